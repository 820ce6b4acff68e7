"""The planet catalog schema and the role of each column in classification.

`Fields` maps column names to Spark SQL type names, in column order. This matches
``dict(df.dtypes)``, so every rule here applies to any DataFrame.
"""

from collections.abc import Iterable, Mapping

Fields = Mapping[str, str]

KEY = "row_id"
LABEL = "p_habitable"

# Not habitable, strictly habitable, loosely habitable.
CLASSES = (0, 1, 2)

# Schema of the message payload. `p_` columns describe the planet, `s_` columns its star.
RECORD_FIELDS: Fields = {
    "p_name": "string",
    "p_detection": "string",
    "p_discovery_facility": "string",
    "p_year": "int",
    "p_update": "date",
    "p_mass": "double",
    "p_mass_error_min": "double",
    "p_mass_error_max": "double",
    "p_mass_limit": "int",
    "p_mass_origin": "string",
    "p_radius": "double",
    "p_radius_error_min": "double",
    "p_radius_error_max": "double",
    "p_radius_limit": "int",
    "p_period": "double",
    "p_period_error_min": "double",
    "p_period_error_max": "double",
    "p_period_limit": "int",
    "p_semi_major_axis": "double",
    "p_semi_major_axis_error_min": "double",
    "p_semi_major_axis_error_max": "double",
    "p_semi_major_axis_limit": "int",
    "p_eccentricity": "double",
    "p_inclination": "double",
    "p_inclination_error_min": "double",
    "p_inclination_error_max": "double",
    "p_inclination_limit": "int",
    "s_name": "string",
    "s_type": "string",
    "s_ra": "double",
    "s_dec": "double",
    "s_mag": "double",
    "s_distance": "double",
    "s_temperature": "double",
    "s_mass": "double",
    "s_radius": "double",
    "s_metallicity": "double",
    "s_age": "double",
    "s_log_lum": "double",
    "s_hz_opt_max": "double",
    "s_hz_con_min": "double",
    "s_hz_con_max": "double",
    "s_snow_line": "double",
    "s_abio_zone": "double",
    "s_tidal_lock": "double",
    "p_habzone_opt": "int",
    "p_habzone_con": "int",
    "p_type_temp": "string",
    "p_habitable": "int",
    "p_esi": "double",
    "s_constellation": "string",
    "s_constellation_abr": "string",
    "s_constellation_eng": "string",
}

# Additional columns that follow the record columns in the catalog and its CSV exports.
EXTRA_FIELDS: Fields = {
    "p_alt_names": "string",
    "p_geo_albedo": "double",
    "p_temp_measured": "double",
    "p_density": "double",
    "p_escape": "double",
    "p_gravity": "double",
    "p_potential": "double",
    "p_omega": "double",
    "p_impact_parameter": "double",
    "p_hill_sphere": "double",
    "p_type": "string",
    "s_type_temp": "string",
    "s_name_hd": "string",
    "s_name_hip": "string",
    "s_ra_str": "string",
    "s_dec_str": "string",
    "s_ra_txt": "string",
    "s_dec_txt": "string",
    "p_eccentricity_limit": "int",
    "s_temperature_limit": "int",
    "s_metallicity_limit": "int",
    "s_age_limit": "int",
    "s_log_g_limit": "int",
    "p_distance": "double",
    "p_periastron": "double",
    "p_apastron": "double",
    "p_distance_eff": "double",
    "p_flux": "double",
    "p_flux_min": "double",
    "p_flux_max": "double",
    "p_temp_equil": "double",
    "p_temp_equil_min": "double",
    "p_temp_equil_max": "double",
    "p_temp_surf": "double",
    "p_temp_surf_min": "double",
    "p_temp_surf_max": "double",
    "s_log_g": "double",
    "s_luminosity": "double",
    "s_hz_opt_min": "double",
    "s_hz_con0_min": "double",
    "s_hz_con0_max": "double",
    "s_hz_con1_min": "double",
    "s_hz_con1_max": "double",
}

CATALOG_FIELDS: Fields = {**RECORD_FIELDS, **EXTRA_FIELDS}

# Columns that are never used as features. Some occur only in other releases of the catalog.
UNUSED_COLUMNS = (
    "p_geo_albedo",
    "p_detection_mass",
    "p_detection_radius",
    "p_alt_names",
    "p_atmosphere",
    "s_disc",
    "s_magnetic_field",
    "p_temp_measured",
    "p_tperi",
    "p_density",
    "p_escape",
    "p_gravity",
    "p_potential",
    "p_omega",
    "p_inclination",
    "p_impact_parameter",
    "p_hill_sphere",
    "p_update",
    "p_mass",
)

# Substring that identifies error bar columns, which are also excluded from the features.
ERROR_BAR_MARKER = "error"

# Static list of columns known to be highly correlated with earlier ones. Scoring drops them
# without computing correlations.
REDUNDANT_COLUMNS = (
    "s_hz_opt_max",
    "s_hz_con_min",
    "s_hz_con_max",
    "s_snow_line",
    "s_constellation_abr",
    "s_constellation_eng",
    "s_ra_txt",
    "s_dec_txt",
    "s_log_g_limit",
    "p_distance",
    "p_periastron",
    "p_apastron",
    "p_distance_eff",
    "p_flux_min",
    "p_flux_max",
    "p_temp_equil_min",
    "p_temp_equil_max",
    "p_temp_surf_min",
    "p_temp_surf_max",
    "s_hz_con0_min",
    "s_hz_con0_max",
    "s_hz_con1_min",
    "s_hz_con1_max",
)

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def is_numeric(data_type: str) -> bool:
    """Return whether a Spark SQL type name is a numeric type."""
    return data_type in INTEGRAL_TYPES + FLOATING_TYPES or data_type.startswith(
        "decimal"
    )


def column_role(name: str, data_type: str) -> str:
    """Return 'key', 'label', 'unused', 'categorical' or 'numeric', based only on name and type."""
    if name == KEY:
        return "key"
    if name == LABEL:
        return "label"
    if name in UNUSED_COLUMNS or ERROR_BAR_MARKER in name:
        return "unused"
    if data_type == "string":
        return "categorical"
    return "numeric" if is_numeric(data_type) else "unused"


def numeric_candidates(fields: Fields) -> list[str]:
    """Return the numeric candidate feature columns, in column order."""
    return [name for name in fields if column_role(name, fields[name]) == "numeric"]


def categorical_candidates(fields: Fields) -> list[str]:
    """Return the categorical candidate feature columns, in column order."""
    return [name for name in fields if column_role(name, fields[name]) == "categorical"]


def feature_candidates(fields: Fields) -> list[str]:
    """Return all candidate feature columns: numeric first, then categorical."""
    return numeric_candidates(fields) + categorical_candidates(fields)


def continuous_candidates(fields: Fields) -> list[str]:
    """Return the numeric candidates that are continuous, as opposed to years and flags."""
    return [
        name for name in numeric_candidates(fields) if fields[name] in FLOATING_TYPES
    ]


def select_record_fields(names: Iterable[str]) -> Fields:
    """Return a subset of the record schema, so that a job decodes only the fields it needs."""
    return {name: RECORD_FIELDS[name] for name in names}

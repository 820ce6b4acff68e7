"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each ``*_cte`` function returns one or more CTEs for a ``WITH`` clause. They implement the rules
as simply as possible, with sorts and windows, and share no logic with the Spark operators.
"""

from collections.abc import Iterable, Sequence

from exosift.schema import (
    EXTRA_FIELDS,
    CATALOG_FIELDS,
    RECORD_FIELDS,
    numeric_candidates,
    categorical_candidates,
)

NUMERIC_COLUMNS = numeric_candidates(CATALOG_FIELDS)
CATEGORICAL_COLUMNS = categorical_candidates(CATALOG_FIELDS)

LABELLED_CTE = (
    "labelled AS (SELECT * FROM planet_catalog WHERE p_habitable IN (0, 1, 2))"
)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render a template for each catalog column, substituting ``{name}`` and ``{type}``."""
    return separator.join(
        template.format(name=name, type=CATALOG_FIELDS[name]) for name in columns
    )


def fill_missing_template(fill_expr: str) -> str:
    """Return a `render_per_column` template that casts to double, using `fill_expr` if missing.

    NaN is detected by its string form, because DuckDB evaluates ``isnan`` from Parquet
    statistics, which exclude NaN.
    """
    return (
        f"IF(lower({{name}}::VARCHAR) NOT LIKE '%nan', {{name}}::DOUBLE, {fill_expr})"
    )


def column_names_cte(columns: Sequence[str]) -> str:
    """Return the ``names`` CTE, with the ``column_no`` and ``column_name`` of each column."""
    rows = ", ".join(
        f"({column_no}, '{name}')" for column_no, name in enumerate(columns)
    )
    return f"names(column_no, column_name) AS (VALUES {rows})"


def melt_numeric_cte(
    source: str, columns: Sequence[str], id_columns_sql: str = "", name: str = "numbers"
) -> str:
    """Return a CTE that unpivots numeric columns, with a null ``value`` for missing values."""
    return _melt_cte(
        name, source, columns, fill_missing_template("NULL"), id_columns_sql
    )


def melt_categorical_cte(
    source: str, columns: Sequence[str], id_columns_sql: str = "", name: str = "texts"
) -> str:
    """Return a CTE that unpivots categorical columns as strings."""
    return _melt_cte(name, source, columns, "{name}::VARCHAR", id_columns_sql)


def _melt_cte(
    name: str,
    source: str,
    columns: Sequence[str],
    value_template: str,
    id_columns_sql: str,
) -> str:
    return f"""{name} AS (
        SELECT {id_columns_sql} unnest([{render_per_column("'{name}'", columns)}]) AS column_name,
            unnest([{render_per_column(value_template, columns)}]) AS value
        FROM {source})"""


def means_cte(by: str = "") -> str:
    """Return the ``means`` CTE, with the count, mean and fill value of each column in ``numbers``."""
    int_columns_sql = render_per_column(
        "'{name}'", (name for name in CATALOG_FIELDS if CATALOG_FIELDS[name] == "int")
    )
    return f"""means AS (
        SELECT {by} column_name, count(value) AS value_count,
            IF(min(value) = max(value), min(value), avg(value)) AS mean_value,
            IF(column_name IN ({int_columns_sql}), trunc(mean_value) + 0, mean_value) AS fill_value
        FROM numbers GROUP BY {by} column_name)"""


def category_codes_cte(by: str = "") -> str:
    """Return the ``codes`` CTE, indexing categories in ``texts`` by descending frequency, null last."""
    return f"""codes AS (
        SELECT {by} column_name, value AS category, count(*) AS row_count,
            row_number() OVER (
                PARTITION BY {by} column_name ORDER BY value IS NULL, count(*) DESC, value
            ) - 1 AS code
        FROM texts GROUP BY {by} column_name, value)"""


def prepared_features_cte(
    source: str, columns: Sequence[str], key: str, by: str = ""
) -> str:
    """Return the ``prepared`` CTE: `source` unpivoted, then imputed and encoded per `by` group."""
    group_sql = f"{by}," if by else ""
    group_condition = f"AND texts.{by} = codes.{by}" if by else ""
    id_columns_sql = f"{key}, p_habitable, {group_sql}"
    return f"""
        {melt_numeric_cte(source, [name for name in columns if name in NUMERIC_COLUMNS], id_columns_sql)},
        {melt_categorical_cte(source, [name for name in columns if name in CATEGORICAL_COLUMNS], id_columns_sql)},
        {means_cte(group_sql)},
        {category_codes_cte(group_sql)},
        prepared AS MATERIALIZED (
            SELECT {key}, p_habitable, column_name, coalesce(value, fill_value, 0) AS value
            FROM numbers JOIN means USING ({group_sql} column_name)
            UNION ALL
            SELECT {key}, p_habitable, texts.column_name, code
            FROM texts JOIN codes ON texts.column_name = codes.column_name
                AND value IS NOT DISTINCT FROM category {group_condition})"""


def category_code_expr(column_name: str, value_expr: str) -> str:
    """Return SQL that looks up a value in ``codes``; null and unseen values get the next unused code."""
    from_clause = f"FROM codes WHERE codes.column_name = {column_name}"
    return f"""coalesce(
        (SELECT code {from_clause} AND category = {value_expr}), (SELECT count(category) {from_clause}))"""


def quartiles_cte(source: str = "numbers") -> str:
    """Return the ``quartiles`` CTE: exact quartiles and IQR bounds per column of a melted `source`."""
    return f"""quartiles AS (
        SELECT column_name, value_count,
            rising[(value_count + 3) // 4] AS q1,
            rising[(value_count + 1) // 2] AS q2,
            rising[(3 * value_count + 3) // 4] AS q3,
            q1 - 1.5 * (q3 - q1) AS low_fence,
            q3 + 1.5 * (q3 - q1) AS high_fence
        FROM (
            SELECT column_name, count(value) AS value_count,
                list(value ORDER BY value NULLS LAST) AS rising
            FROM {source} GROUP BY column_name))"""


def cast_csv_field(field_expr: str, data_type: str) -> str:
    """Return SQL that casts a CSV field to `data_type`, or to null if it is invalid."""
    patterns = {
        "int": "[+-]?[0-9]+",
        "bigint": "[+-]?[0-9]+",
        "double": "NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    if data_type == "string":
        return field_expr
    matches_pattern = f"regexp_full_match({field_expr}, '{patterns[data_type]}')"
    return f"IF({matches_pattern}, try_cast({field_expr} AS {data_type}), NULL)"


def cast_json_member(data_type: str) -> str:
    """Return SQL that casts a value in ``members`` to `data_type`, or to null if it is invalid."""
    allowed_json_types = {
        "int": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    if data_type in allowed_json_types:
        return f"IF(kind IN ({allowed_json_types[data_type]}), try_cast(text AS {data_type}), NULL)"
    return cast_csv_field("text", data_type)


_TYPED_FIELDS = ", ".join(
    f"{cast_csv_field(f'fields[{position}]', CATALOG_FIELDS[name])} AS {name}"
    for position, name in enumerate(CATALOG_FIELDS, start=1)
)

# `lines` splits each line into `fields`; `csv_rows` casts them, skipping headers and blank lines.
CSV_ROWS_CTE = f"""
    lines AS (
        SELECT *, [
            nullif(IF(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:]), '')
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')
        ] AS fields, trim(line_text, ' ') = '' AS is_blank
        FROM catalog_csv_lines),
    csv_rows AS MATERIALIZED (
        SELECT line_id, file_name, fields, {_TYPED_FIELDS}
        FROM lines WHERE line_no > 0 AND NOT is_blank)"""

# `feed` flags valid JSON objects as `readable`; `members` has the last value of each top-level key.
JSON_MEMBERS_CTE = """
    feed AS MATERIALIZED (
        SELECT *, try(decode(payload)) AS document,
            coalesce(try(json_type(document)) = 'OBJECT', false) AS readable
        FROM planet_messages WHERE topic = 'topic2'),
    members AS MATERIALIZED (
        SELECT message_id, member.key, member.type AS kind, member.value ->> '$' AS text
        FROM (SELECT message_id, IF(readable, document, '{}') AS object FROM feed),
            json_each(object) AS member
        QUALIFY member.id = max(member.id) OVER (PARTITION BY message_id, member.key))"""

_DECODED_FIELDS = ", ".join(
    f"any_value(IF(key = '{name.upper()}', {cast_json_member(data_type)}, NULL)) AS {name}"
    for name, data_type in RECORD_FIELDS.items()
)

# `records` has the decoded record of every feed message.
RECORDS_CTE = f"""{JSON_MEMBERS_CTE},
    records AS MATERIALIZED (
        SELECT message_id, batch_no, sent_at, {_DECODED_FIELDS}
        FROM feed LEFT JOIN members USING (message_id)
        GROUP BY message_id, batch_no, sent_at)"""


def feature_vectors_cte(source: str, key: str) -> str:
    """Return the ``vectors`` CTE, with the deployed models' ``features`` for each ``id``."""
    id_columns_sql = f"{key} AS id,"
    return f"""
        {melt_numeric_cte(source, numeric_candidates(RECORD_FIELDS), id_columns_sql, "input_numbers")},
        {melt_categorical_cte(source, categorical_candidates(RECORD_FIELDS), id_columns_sql, "input_texts")},
        vectors AS MATERIALIZED (
            SELECT id, list(coalesce(value, fill_value) ORDER BY feature_no) AS features
            FROM (
                SELECT id, feature_no, fill_value, value
                FROM input_numbers JOIN saved_features USING (column_name)
                UNION ALL
                SELECT id, feature_no, fill_value, list_position(categories, value) - 1
                FROM input_texts JOIN saved_features USING (column_name))
            GROUP BY id)"""


def tree_leaves_cte(
    model: str = "decision_tree", vectors: str = "vectors", name: str = "leaves"
) -> str:
    """Return CTEs that find each feature vector's leaf in each tree. Requires ``WITH RECURSIVE``."""
    return f"""
        {name}_nodes AS (SELECT * FROM saved_nodes WHERE model_name = '{model}'),
        {name}_walk AS (
            SELECT id, features, unnest((SELECT list(DISTINCT tree_no) FROM {name}_nodes))
                AS tree_no, 0 AS node_no
            FROM {vectors}
            UNION ALL
            SELECT id, features, tree_no, IF(
                IF(len(left_codes) > 0,
                    list_contains(left_codes::DOUBLE[], features[feature_no + 1]),
                    features[feature_no + 1] <= threshold),
                left_child, right_child)
            FROM {name}_walk JOIN {name}_nodes USING (tree_no, node_no)
            WHERE left_child >= 0),
        {name} AS (
            SELECT id, tree_no, node_no AS leaf_no,
                class_counts[1] AS count_0, class_counts[2] AS count_1, class_counts[3] AS count_2,
                count_0 / list_sum(class_counts) AS probability_0,
                count_1 / list_sum(class_counts) AS probability_1,
                count_2 / list_sum(class_counts) AS probability_2,
                {argmax_class_expr("count")} AS prediction
            FROM {name}_walk JOIN {name}_nodes USING (tree_no, node_no)
            WHERE left_child < 0)"""


def argmax_class_expr(prefix: str) -> str:
    """Return SQL for the class with the largest ``<prefix>_<class>``; ties go to the lowest class."""
    return f"""CASE greatest({prefix}_0, {prefix}_1, {prefix}_2)
        WHEN {prefix}_0 THEN 0 WHEN {prefix}_1 THEN 1 ELSE 2 END"""


# `scored` joins each decoded feed record to the saved tree's predictions.
SCORED_FEED_CTE = f"""{RECORDS_CTE}, {feature_vectors_cte("records", "message_id")}, {tree_leaves_cte()},
    scored AS (SELECT * FROM records JOIN leaves ON id = message_id)"""

# `refitted` has the saved tree's predictions for each message, with preprocessing refitted per batch.
REFITTED_FEED_CTE = f"""
    {prepared_features_cte("records", list(RECORD_FIELDS), "message_id", by="batch_no")},
    batch_vectors AS MATERIALIZED (
        SELECT message_id AS id, list(value ORDER BY feature_no) AS features
        FROM prepared JOIN saved_features USING (column_name) GROUP BY message_id),
    {tree_leaves_cte(vectors="batch_vectors", name="refitted")}"""

_EXTRA_STRING_COLUMNS = [
    name for name, data_type in EXTRA_FIELDS.items() if data_type == "string"
]
_EXTRA_NUMERIC_COLUMNS = [
    name for name in EXTRA_FIELDS if name not in _EXTRA_STRING_COLUMNS
]

EXTRA_COLUMN_ARRAYS = f"""
    [{render_per_column("{name}::DOUBLE", _EXTRA_NUMERIC_COLUMNS)}] AS more_numbers,
    [{render_per_column("{name}", _EXTRA_STRING_COLUMNS)}] AS more_texts"""

PREDICTED_COUNTS = ", ".join(
    f"count(*) FILTER (prediction = {predicted}) AS predicted_{predicted}"
    for predicted in range(3)
)

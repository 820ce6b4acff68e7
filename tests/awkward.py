"""Generate a small test dataset in which every table covers the edge cases its format allows.

All values are synthetic, including the malformed payloads and CSV lines.
"""

import csv
import datetime
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from exosift.schema import CATALOG_FIELDS, LABEL, RECORD_FIELDS

NAN = float("nan")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# U+FF5E sorts before U+1F30D by code point, but after it in UTF-16.
EDGE_CASE_STRINGS = [
    *("", " ", "a", "A", "a ", " a", "1:a", "007", "NaN", "null", "#note"),
    *("é", "é", "～", "\U0001f30d"),
    *(
        "it's",
        'say "hi"',
        "one, two",
        "back\\slash",
        "end\\",
        "${env:HOME}",
        "`tick`",
        "\t",
    ),
]

SAVED_NUMERIC_COLUMNS = [
    *(
        "p_year",
        "p_radius",
        "p_period",
        "p_semi_major_axis",
        "p_eccentricity",
        "s_distance",
    ),
    *("s_temperature", "s_mass", "p_habzone_opt", "p_mass_limit", "p_esi"),
]
SAVED_CATEGORICAL_COLUMNS = ["p_detection", "p_name", "s_type", "p_type_temp"]
SAVED_COLUMNS = [
    *SAVED_CATEGORICAL_COLUMNS[:1],
    *SAVED_NUMERIC_COLUMNS,
    *SAVED_CATEGORICAL_COLUMNS[1:],
]

EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{}",
        b" {\n}\n",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"P_YEAR": 1}]',
    ),
    *(
        b"plain words",
        b'{"P_NAME": "cut',
        b'{"P_YEAR": 1',
        b'{"P_YEAR": 1} tail',
        b"{}{}",
    ),
    *(b"{'P_NAME': 'single'}", b'{"P_NAME": "\xc3("}', b"\xed\xa0\x80", b"\xc0\xaf"),
    b'{"P_YEAR": 2019.0, "P_RADIUS": "1.5", "P_ESI": "NaN", "P_MASS": true, "S_AGE": 3}',
    b'{"P_YEAR": 2147483648, "P_MASS_LIMIT": -2147483648, "P_HABITABLE": 1e0, "S_RA": [1]}',
    b'{"P_RADIUS": 1, "P_RADIUS": "two", "P_YEAR": "x", "P_YEAR": 2020, "X": 1, "X": null}',
    b'{"P_NAME": 12, "S_NAME": true, "S_TYPE": {"a":[1,"b"]}, "P_UPDATE": "2021-02-30"}',
    b'{"p_name": "lower", "NOTE": {"P_NAME": "nested"}, "": NaN, "P_UPDATE": "2021-2-3"}',
    b'{"P_NAME": "a", "P_UPDATE": 18000, "S_MASS": "Infinity", "P_TYPE_TEMP": NaN}',
    b'{"\\u0050_NAME": "\\u0061", "P_UPDATE": "2024-02-29", "P_ESI": NaN, "P_HABZONE_OPT": NaN}',
]


def make_planet(rng):
    """Return a catalog row whose label can be learned from its radius and habitable zone flag."""
    row = {}
    for name, data_type in CATALOG_FIELDS.items():
        value_by_type = {
            "string": rng.choice(EDGE_CASE_STRINGS),
            "int": rng.choice([0] * 40 + [1, -1]),
            "double": round(rng.uniform(-5, 20), 2),
            "date": datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(3)),
        }
        row[name] = value_by_type[data_type]
    row["p_name"] = rng.choice(["Hot b", f"Planet {rng.randrange(200)}", row["p_name"]])
    row["p_year"] = rng.randrange(-5, 0)
    row["p_habzone_opt"] = rng.randrange(2)
    row["p_flux"] = rng.choice([0.0, -0.0, 1.0])
    row["s_mag"] = 0.1
    row["s_ra"] = row["p_period"] * 1e-12
    row["s_dec"] = 1e5 - row["p_period"]
    row["s_constellation_abr"] = row["s_constellation"]
    row[LABEL] = row["p_habzone_opt"] * (1 if row["p_radius"] < 7 else 2)
    for name, data_type in CATALOG_FIELDS.items():
        if rng.random() < 0.02:
            row[name] = rng.choice([None, NAN]) if data_type == "double" else None
    if rng.random() < 0.03:
        row[LABEL] = rng.choice([-1, 7])
    return row | {"s_age_limit": None, "s_log_g": NAN, "s_name_hip": None}


def catalog(rng):
    rows = [make_planet(rng) for _ in range(400)]
    rows += [rows[0]] * 30
    row_ids = rng.sample(range(-(2**40), 2**40), len(rows))
    return [{"row_id": row_id, **row} for row_id, row in zip(row_ids, rows)]


def payload(row, ascii_only=False):
    record = {name.upper(): value for name, value in row.items()}
    return json.dumps(record, default=str, ensure_ascii=ascii_only).encode()


def messages(rng):
    payloads = [
        payload(make_planet(rng), ascii_only=rng.random() < 0.5) for _ in range(120)
    ]
    payloads += [payloads[0]] * 60 + EDGE_CASE_PAYLOADS * 2
    payloads += [
        payload({name: make_planet(rng)[name] for name in RECORD_FIELDS})
        for _ in range(3)
    ]
    # Daylight saving time starts on this date in the test session's time zone, skipping an hour.
    dst_start_date = datetime.datetime(2025, 3, 9)
    rows = [
        {
            "message_id": message_id,
            "topic": rng.choice(["topic2"] * 20 + ["topic1", "Topic2"]),
            "batch_no": rng.choice([-1, 4, 5, 5, 11]),
            "sent_at": dst_start_date + datetime.timedelta(minutes=rng.randrange(300)),
            "payload": body,
        }
        for message_id, body in zip(rng.sample(range(10_000), len(payloads)), payloads)
    ]
    rows[1] |= {"topic": "topic2", "batch_no": 2}
    return rows


def format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_csv_lines(rng):
    def make_line(**overrides):
        return format_csv_line((make_planet(rng) | overrides).values())

    header = ",".join(CATALOG_FIELDS).upper()
    type_mismatches = [
        *(
            {"p_year": "2019.0"},
            {"p_mass_limit": "3000000000"},
            {"p_period_limit": " 1"},
        ),
        *({"p_omega": "n/a"}, {"s_mass": "1d"}, {"s_age": "1.5 "}, {"p_esi": "nan"}),
        *(
            {"p_update": "2021-02-30"},
            {"p_update": "2021-2-3"},
            {"s_log_g_limit": "0.5"},
        ),
    ]
    edge_case_lines = [
        *("", "   ", "\t", "only one", '"a, b",c', "," * 95, "," * 94, header),
        *(
            make_line() + ",",
            make_line() + ',"x, y"',
            make_line(p_radius="+.5e1", p_year="+7", p_period="3."),
        ),
        *(make_line(**overrides) for overrides in type_mismatches),
    ]
    lines_by_file = {
        "large.csv": [make_line() for _ in range(150)] + [make_line()] * 70,
        "_odd 100% + 天/name.csv": edge_case_lines,
        "007": [make_line()],
        "empty.csv": [],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate([header, *lines])
    ]
    rng.shuffle(rows)
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def make_prediction_pairs(rng, **choices):
    choices["run_id"] = [1] * 20 + list(range(2, 40))
    choices["prediction"] = [0.0, 0.0, 1.0, 2.0] * 3 + [0.5, NAN]
    choices[LABEL] = [0.0, 0.0, 1.0, 2.0] * 3 + [-0.0, -1.0, None, NAN]
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(600)
    ]


def saved_features():
    return [
        {
            "column_name": name,
            "feature_no": feature_no,
            "fill_value": (
                float(len(EDGE_CASE_STRINGS) - 3)
                if name in SAVED_CATEGORICAL_COLUMNS
                else 0.5
            ),
            "categories": (
                EDGE_CASE_STRINGS[:2:-1] if name in SAVED_CATEGORICAL_COLUMNS else []
            ),
        }
        for feature_no, name in reversed(list(enumerate(SAVED_COLUMNS)))
    ]


def make_tree_nodes(rng, max_depth, largest_count=1000):
    """Return the nodes of a random decision tree, numbered in arbitrary order."""
    node_numbers = iter(rng.sample(range(1, 10_000), 2 ** (max_depth + 1)))

    def build_subtree(node_no, remaining_depth):
        class_counts = [rng.randint(1, largest_count) for _ in range(3)]
        node = {
            "node_no": node_no,
            "left_child": -1,
            "right_child": -1,
            "feature_no": -1,
        }
        node |= {"threshold": 0.0, "left_codes": [], "class_counts": class_counts}
        if remaining_depth == 0 or (
            remaining_depth < max_depth - 1 and rng.random() < 0.1
        ):
            return [node]
        node |= {"left_child": next(node_numbers), "right_child": next(node_numbers)}
        node["feature_no"] = rng.randrange(len(SAVED_COLUMNS))
        if (
            SAVED_COLUMNS[node["feature_no"]] in SAVED_CATEGORICAL_COLUMNS
            and rng.random() < 0.8
        ):
            node["left_codes"] = rng.sample(range(len(EDGE_CASE_STRINGS)), 10)
        else:
            node["threshold"] = rng.choice([-3.0, 0.0, 0.5, 5.0, 10.0])
        return [
            node,
            *build_subtree(node["left_child"], remaining_depth - 1),
            *build_subtree(node["right_child"], remaining_depth - 1),
        ]

    return build_subtree(0, max_depth)


def saved_nodes(rng):
    trees = {("decision_tree", 3): make_tree_nodes(rng, 5, largest_count=3)}
    trees |= {
        ("random_forest", tree_no): make_tree_nodes(rng, tree_no % 6)
        for tree_no in range(20)
    }
    return [
        {"model_name": name, "tree_no": tree_no, **node}
        for (name, tree_no), nodes in trees.items()
        for node in nodes
    ]


def saved_weights(rng):
    """Return model weights with intercepts large enough to overflow a naive softmax."""
    return [
        {
            "class_no": class_no,
            "intercept": 5000 + rng.uniform(-1, 1),
            "weights": [rng.uniform(-1, 1) for _ in SAVED_COLUMNS],
        }
        for class_no in (2, 0, 1)
    ]


def imported_nodes(rng):
    """Return MLlib-format tree nodes whose splits have fewer or more categories than the catalog."""
    rows = []
    for node in make_tree_nodes(rng, 5, largest_count=3):
        class_counts = node["class_counts"]
        num_categories = -1
        split_values = [node["threshold"]]
        if node["left_codes"]:
            num_categories = rng.choice([4, 9, 1200])
            split_values = rng.sample(
                range(num_categories), rng.randrange(num_categories)
            )
        rows.append(
            {
                **node,
                "node_id": node["node_no"],
                "prediction": class_counts.index(max(class_counts)),
                "impurity_stats": class_counts,
                "raw_count": sum(class_counts),
                "feature_index": node["feature_no"],
                "left_categories_or_threshold": (
                    split_values if node["left_child"] >= 0 else []
                ),
                "num_categories": num_categories,
            }
        )
    return rows


def write_table(data_dir, name, rows, **column_types):
    def to_arrow_type(data_type):
        is_list = isinstance(data_type, list)
        return (
            pa.list_(ARROW_TYPES[data_type[0]]) if is_list else ARROW_TYPES[data_type]
        )

    schema = pa.schema(
        {column: to_arrow_type(data_type) for column, data_type in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def write_tables(data_dir, with_rows=True):
    """Write all tables as Parquet. If `with_rows` is false, only the model tables are populated."""
    rng = random.Random(7)
    pair_types = {"prediction": "float", LABEL: "float"}

    def write_data_table(name, rows, **column_types):
        write_table(data_dir, name, rows if with_rows else [], **column_types)

    write_data_table("planet_catalog", catalog(rng), row_id="bigint", **CATALOG_FIELDS)
    write_data_table(
        "planet_messages",
        messages(rng),
        message_id="bigint",
        topic="string",
        batch_no="int",
        sent_at="timestamp_ntz",
        payload="binary",
    )
    write_data_table(
        "catalog_csv_lines",
        make_csv_lines(rng),
        line_id="bigint",
        file_name="string",
        line_no="bigint",
        line_text="string",
    )
    write_data_table(
        "holdout_pairs",
        make_prediction_pairs(rng, model_name=["tree", "Tree", "tree ", ""]),
        run_id="bigint",
        model_name="string",
        **pair_types,
    )
    write_data_table(
        "tuning_pairs",
        make_prediction_pairs(
            rng, max_depth=[5, 10], min_rows=[1, 2], fold_no=[0, 1, 2]
        ),
        run_id="bigint",
        max_depth="int",
        min_rows="int",
        fold_no="int",
        **pair_types,
    )
    write_table(
        data_dir,
        "saved_features",
        saved_features(),
        column_name="string",
        feature_no="bigint",
        fill_value="double",
        categories=["string"],
    )
    write_table(
        data_dir,
        "saved_nodes",
        saved_nodes(rng),
        model_name="string",
        **dict.fromkeys(["tree_no", "node_no", "left_child", "right_child"], "int"),
        feature_no="bigint",
        threshold="double",
        left_codes=["int"],
        class_counts=["bigint"],
    )
    write_table(
        data_dir,
        "saved_weights",
        saved_weights(rng),
        class_no="bigint",
        intercept="double",
        weights=["double"],
    )
    write_table(
        data_dir,
        "imported_model",
        [
            {
                "metadata_json": '{"numFeatures":15,"numClasses":3}',
                "feature_names": SAVED_COLUMNS,
            }
        ],
        metadata_json="string",
        feature_names=["string"],
    )
    write_table(
        data_dir,
        "imported_nodes",
        imported_nodes(rng),
        **dict.fromkeys(["node_id", "raw_count"], "bigint"),
        **dict.fromkeys(["prediction", "impurity", "gain"], "double"),
        **dict.fromkeys(
            ["left_child", "right_child", "feature_index", "num_categories"], "int"
        ),
        **dict.fromkeys(["impurity_stats", "left_categories_or_threshold"], ["double"]),
    )

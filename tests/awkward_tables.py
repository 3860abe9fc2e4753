"""Small edge-case tables. All payments, devices and malformed records in them are synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.layout import IDENTITY_SCHEMA, TRANSACTION_SCHEMA

NAN = float("nan")

# Number of rows for the hot key, in both the transaction and identity tables.
HOT_KEY_COPIES = 40

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    " 7 ",
    "1e3",
    "null",
    "NaN",
    "\\N",
    'x "y", z\\',
    "#1",
    '""',
]
EDGE_CASE_STRINGS += [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
EDGE_CASE_STRINGS += ["\N{FULLWIDTH TILDE}", "\N{COMPASS}"]

INVALID_NUMBERS = [
    "n/a",
    "12d",
    "1f",
    "Inf",
    "Infinity",
    "nan",
    " 1",
    "1 ",
    "0x10",
    "1.2.3",
    "1,5",
    "-",
    ".",
    "1e",
]
VALID_NUMBERS = ["NaN", "+1", "-.5", "5.", "1e3", "1E-3", "007"]


def _table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        to_arrow_schema(
            StructType([field for field in schema if field.name in rows[0]])
        ),
    )


def _generate_payments(
    rng: random.Random, keys: range, browsers: list[str]
) -> tuple[pa.Table, pa.Table]:
    transactions, identities = [], []
    for index, key in enumerate(keys):
        is_fraud = int(index % 5 == 1)
        transaction = {
            "transactionid": key,
            "isfraud": is_fraud,
            "transactiondt": rng.randrange(5 * 86_400),
            "transactionamt": round(rng.uniform(1, 100), 2),
            "productcd": rng.choice(
                ["W", "w", "C "] if is_fraud else ["W", "w", "C ", "honest"]
            ),
            "card1": None if index == 6 else rng.choice([1, 1, 2, 3 + index]),
            "card4": None if index in (6, 11) else rng.choice(["", "zeta", "Zeta"]),
            "card6": "only",
            "dist1": rng.choice([None, None, NAN, 1.5]) if index else None,
            "dist2": None,
            "c1": NAN if index == 7 else rng.choice([0.0, -0.0, 2.5]),
            "c2": 0.1,
            "c3": round(rng.gauss(2 * is_fraud, 1), 1),
            "v1": rng.gauss(3 * is_fraud, 1),
        }
        identity = {
            "transactionid": key if index % 7 != 3 else -key,
            "id_01": None if index == 8 else float(rng.randrange(-3, 3)),
            "id_23": None,
            "id_31": rng.choice(browsers),
            "devicetype": rng.choice([None, "mobile"]) if index else None,
            "deviceinfo": (
                "long " * 1000 if index == 2 else f"device {rng.randrange(40)}"
            ),
        }
        transactions += [transaction] * (
            HOT_KEY_COPIES if index == 0 else 1 + (index % 9 == 2)
        )
        identities += [identity] * (
            HOT_KEY_COPIES if index == 0 else 1 + (index % 6 == 2)
        )
    rng.shuffle(transactions)
    rng.shuffle(identities)
    return _table(transactions, TRANSACTION_SCHEMA), _table(identities, IDENTITY_SCHEMA)


def _format_csv_line(schema: StructType, record: dict) -> str:
    fields = (str(record.get(name, "")) for name in schema.names)
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def _build_csv_archive(schema: StructType, records: list[dict]) -> pa.Table:
    """Build a table of lines from three CSV files: one header-only, two with the records and some malformed lines."""
    header = ",".join(schema.names)
    lines = [_format_csv_line(schema, record) for record in records]
    malformed_lines = [
        "",
        " ",
        lines[0] + ",",
        lines[0] + ",x",
        ",".join(lines[0].split(",")[:9]),
    ]
    files = {
        7: [header],
        8: [header, *lines[::2], *malformed_lines],
        2**40: [header, "", *lines[1::2]],
    }
    return pa.Table.from_pylist(
        [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for file_id, file_lines in files.items()
            for line_no, line in reversed(list(enumerate(file_lines, start=1)))
        ]
    )


def _generate_csv_archives(rng: random.Random) -> tuple[pa.Table, pa.Table]:
    edge_cases = [{"v339": text} for text in INVALID_NUMBERS] + [
        {"c1": text} for text in VALID_NUMBERS
    ]
    edge_cases += [{"card1": text} for text in ("+5", "5.0", str(2**63))] + [
        {"c2": 2**31},
        {"c3": -(2**31)},
    ]
    transactions = [
        {
            "transactionid": key // 2,
            "isfraud": key % 3 // 2,
            "transactiondt": key,
            "transactionamt": key + 1,
        }
        | {
            "productcd": rng.choice(["W", " W", "a, b"]),
            "card4": rng.choice(["", "007", "7"]),
            **edge_case,
        }
        for key, edge_case in enumerate(edge_cases)
    ]
    identities = [
        {"transactionid": key, "id_01": rng.choice(["", "1.5", "?"]), "id_31": "007"}
        | {"deviceinfo": rng.choice(["", "null", " pad ", "one, two", "竹"])}
        for key in range(1, 16)
    ]
    return (
        _build_csv_archive(TRANSACTION_SCHEMA, transactions + transactions[14:15] * 70),
        _build_csv_archive(IDENTITY_SCHEMA, identities + identities[6:7]),
    )


def _generate_model_scores(rng: random.Random) -> pa.Table:
    models = {
        "spread": lambda is_fraud: (rng.random() + is_fraud * rng.random()) / 2,
        "tied": lambda is_fraud: rng.choice([0.0, 0.5, 1.0, None]),
        "always": lambda is_fraud: 0.9,
        "Never": lambda is_fraud: 0.5,
        "perfect": float,
        "perfect too": float,
        "no fraud": lambda is_fraud: None if is_fraud else 0.7,
        "only fraud": lambda is_fraud: rng.random() if is_fraud else None,
        "silent": lambda is_fraud: None,
    }
    rows = []
    for key in range(60):
        is_fraud = int(key % 6 == 0)
        payment = {
            "isfraud": is_fraud,
            "transactiondt": key * 8640,
            "transactionamt": key + 0.25,
        }
        payment |= {"productcd": "WwC"[key % 3], "card1": None if key == 6 else key % 4}
        for name, scorer in models.items():
            row = {
                "transactionid": key,
                "model_name": name,
                "fold": key % 4,
                **payment,
                "probability": scorer(is_fraud),
            }
            rows += [row] * (30 if key == 12 else 1)
    rng.shuffle(rows)
    return _cast_to_int(pa.Table.from_pylist(rows), "fold", "isfraud")


def _generate_tuning_log(rng: random.Random) -> pa.Table:
    rows = [
        {
            "entry_id": entry_id,
            "run_id": rng.randrange(4),
            "candidate_no": rng.randrange(4),
        }
        | {
            "model_family": "logistic",
            "reg_param": rng.choice([None, 0.5]),
            "elastic_net": 0.0,
        }
        | {
            "max_iter": 10,
            "max_depth": rng.choice([None, 3]),
            "max_bins": 135,
            "fold": rng.randrange(4),
        }
        | {"metric": rng.choice([None, *[0.1, 0.7] * 5])}
        for entry_id in range(200)
    ]
    table = pa.Table.from_pylist(rows + rng.sample(rows, 20))
    return _cast_to_int(
        table, "candidate_no", "max_iter", "max_depth", "max_bins", "fold"
    )


def _cast_to_int(table: pa.Table, *columns: str) -> pa.Table:
    fields = [
        field.with_type(pa.int32()) if field.name in columns else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build all job input tables, keyed by table name."""
    rng = random.Random(5)
    tables = {
        "model_scores": _generate_model_scores(rng),
        "tuning_log": _generate_tuning_log(rng),
    }
    tables["train_transaction"], tables["train_identity"] = _generate_payments(
        rng, range(1, 121), EDGE_CASE_STRINGS
    )
    test_transactions, tables["test_identity"] = _generate_payments(
        rng, range(201, 241), ["a", "new", "New", None]
    )
    tables["test_transaction"] = test_transactions.drop_columns("isfraud")
    tables["transaction_csv"], tables["identity_csv"] = _generate_csv_archives(rng)
    return tables


def write_tables(
    data_dir: Path, tables: dict[str, pa.Table], part_name: str = "part-0"
) -> str:
    """Write one Parquet part file to each table's directory and return the parent directory."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"{part_name}.parquet")
    return str(data_dir)

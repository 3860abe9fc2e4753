"""Column names and schema definitions for the payment tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY = "transactionid"
LABEL = "isfraud"
TIME = "transactiondt"
AMOUNT = "transactionamt"
PRODUCT = "productcd"
CARD = "card1"
CARD_COMPANY = "card4"

MODEL = "model_name"
PROBABILITY = "probability"
PREDICTION = "prediction"

# These columns are populated for every labelled payment.
CORE_COLUMNS = (KEY, LABEL, TIME, AMOUNT, PRODUCT)


def _numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}{number}" for number in range(1, count + 1))


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# Features engineered by the payment provider: flags, counts and sums.
PROVIDER_FEATURES = _numbered_columns("v", 339)

TRANSACTION_SCHEMA = StructType(
    _fields(LongType(), KEY)
    + _fields(IntegerType(), LABEL)
    + _fields(LongType(), TIME)
    + _fields(DoubleType(), AMOUNT)
    + _fields(StringType(), PRODUCT)
    + _fields(LongType(), CARD)
    + _fields(DoubleType(), "card2", "card3")
    + _fields(StringType(), CARD_COMPANY)
    + _fields(DoubleType(), "card5")
    + _fields(StringType(), "card6")
    + _fields(DoubleType(), "addr1", "addr2", "dist1", "dist2")
    + _fields(StringType(), "p_emaildomain", "r_emaildomain")
    + _fields(DoubleType(), *_numbered_columns("c", 14), *_numbered_columns("d", 15))
    + _fields(StringType(), *_numbered_columns("m", 9))
    + _fields(DoubleType(), *PROVIDER_FEATURES)
)

# Among id_01 to id_38, these are string codes and flags; the rest are numeric.
_TEXT_IDENTITY_NUMBERS = {12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38}

IDENTITY_SCHEMA = StructType(
    _fields(LongType(), KEY)
    + [
        StructField(
            f"id_{number:02d}",
            StringType() if number in _TEXT_IDENTITY_NUMBERS else DoubleType(),
        )
        for number in range(1, 39)
    ]
    + _fields(StringType(), "devicetype", "deviceinfo")
)

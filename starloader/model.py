"""The film-rental model: source columns and the specs that drive the generic operators.

Nothing in ``operators`` names a film-rental table; this module is the one place that does.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Source columns in extract order (the CSV field order of the landed files).
CUSTOMER_COLUMNS = [
    "customer_id", "store_id", "first_name", "last_name", "email", "address_id", "active",
    "create_date", "last_update",
]
FILM_COLUMNS = [
    "film_id", "title", "description", "release_year", "language_id", "original_language_id",
    "rental_duration", "rental_rate", "length", "replacement_cost", "rating", "special_features",
    "last_update",
]
RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
    "last_update",
]
PAYMENT_COLUMNS = [
    "payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update",
]

# Raw table types, by column (Spark DDL types).
RAW_TYPES = {
    "customer": {
        "customer_id": "bigint", "store_id": "bigint", "first_name": "string",
        "last_name": "string", "email": "string", "address_id": "bigint", "active": "boolean",
        "create_date": "timestamp_ntz", "last_update": "timestamp_ntz",
    },
    "film": {
        "film_id": "bigint", "title": "string", "description": "string", "release_year": "int",
        "language_id": "bigint", "original_language_id": "bigint", "rental_duration": "bigint",
        "rental_rate": "decimal(4,2)", "length": "bigint", "replacement_cost": "decimal(5,2)",
        "rating": "string", "special_features": "string", "last_update": "timestamp_ntz",
    },
    "rental": {
        "rental_id": "bigint", "rental_date": "timestamp_ntz", "inventory_id": "bigint",
        "customer_id": "bigint", "return_date": "timestamp_ntz", "staff_id": "bigint",
        "last_update": "timestamp_ntz",
    },
    "payment": {
        "payment_id": "bigint", "customer_id": "bigint", "staff_id": "bigint",
        "rental_id": "bigint", "amount": "decimal(5,2)", "payment_date": "timestamp_ntz",
        "last_update": "timestamp_ntz",
    },
}

RAW_COLUMNS = {
    "customer": CUSTOMER_COLUMNS,
    "film": FILM_COLUMNS,
    "rental": RENTAL_COLUMNS,
    "payment": PAYMENT_COLUMNS,
}

# Columns that must not be NULL for a raw record to load.
RAW_REQUIRED = {"customer": [], "film": ["title"], "rental": [], "payment": []}

# Where each source table comes from in the extract folder.
SOURCE_FILES = {"customer": "patron", "film": "film", "rental": "rental", "payment": "payment"}

CUSTOMER_ATTRS = [
    "store_id", "first_name", "last_name", "email", "address_id", "active", "create_date",
]
# What identifies or locates a person.
CUSTOMER_PERSONAL = ["first_name", "last_name", "email", "address_id"]
FILM_ATTRS = [
    "title", "description", "release_year", "language_id", "original_language_id",
    "rental_duration", "rental_rate", "length", "replacement_cost", "rating", "special_features",
]


@dataclass(frozen=True)
class StageSpec:
    """How a raw table is keyed into its stage table."""

    table: str
    nk: str
    stage_sk: str
    columns: list[str]
    widen: dict[str, str] = field(default_factory=dict)

    @property
    def stage_columns(self) -> list[str]:
        return [self.stage_sk, *self.columns]


@dataclass(frozen=True)
class DimensionSpec:
    """A type-2 dimension: natural key, surrogate key and tracked attributes."""

    name: str
    nk: str
    sk: str
    attrs: list[str]
    stage: StageSpec

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.nk, *self.attrs, "start_date", "end_date", "is_current"]


CUSTOMER_STAGE = StageSpec("customer", "customer_id", "stage_customer_sk", CUSTOMER_COLUMNS)
FILM_STAGE = StageSpec(
    "film", "film_id", "stage_film_sk", FILM_COLUMNS,
    widen={"rental_rate": "decimal(5,2)", "replacement_cost": "decimal(6,2)"},
)
RENTAL_STAGE = StageSpec("rental", "rental_id", "stage_rental_sk", RENTAL_COLUMNS)
PAYMENT_STAGE = StageSpec(
    "payment", "payment_id", "stage_payment_sk", PAYMENT_COLUMNS, widen={"amount": "decimal(6,2)"},
)
STAGES = {s.table: s for s in (CUSTOMER_STAGE, FILM_STAGE, RENTAL_STAGE, PAYMENT_STAGE)}

DIM_CUSTOMER = DimensionSpec("dim_customer", "customer_id", "customer_sk", CUSTOMER_ATTRS, CUSTOMER_STAGE)
DIM_FILM = DimensionSpec("dim_film", "film_id", "film_sk", FILM_ATTRS, FILM_STAGE)

FACT_RENTAL_COLUMNS = [
    "rental_sk", "rental_id", "customer_sk", "film_sk", "inventory_id", "staff_id",
    "rental_date", "return_date", "load_datetime",
]
FACT_PAYMENT_COLUMNS = [
    "payment_sk", "payment_id", "customer_sk", "film_sk", "rental_id", "staff_id", "amount",
    "payment_date", "load_datetime",
]

# Spark DDL of every warehouse table, in column order.
WAREHOUSE_DDL = {
    "dim_customer": (
        "customer_sk BIGINT, customer_id BIGINT, store_id BIGINT, first_name STRING, "
        "last_name STRING, email STRING, address_id BIGINT, active BOOLEAN, "
        "create_date TIMESTAMP_NTZ, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
        "is_current BOOLEAN"
    ),
    "dim_film": (
        "film_sk BIGINT, film_id BIGINT, title STRING, description STRING, release_year INT, "
        "language_id BIGINT, original_language_id BIGINT, rental_duration BIGINT, "
        "rental_rate DECIMAL(5,2), length BIGINT, replacement_cost DECIMAL(6,2), rating STRING, "
        "special_features STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
        "is_current BOOLEAN"
    ),
    "fact_rental": (
        "rental_sk BIGINT, rental_id BIGINT, customer_sk BIGINT, film_sk BIGINT, "
        "inventory_id BIGINT, staff_id BIGINT, rental_date TIMESTAMP_NTZ, "
        "return_date TIMESTAMP_NTZ, load_datetime TIMESTAMP_NTZ"
    ),
    "fact_payment": (
        "payment_sk BIGINT, payment_id BIGINT, customer_sk BIGINT, film_sk BIGINT, "
        "rental_id BIGINT, staff_id BIGINT, amount DECIMAL(6,2), payment_date TIMESTAMP_NTZ, "
        "load_datetime TIMESTAMP_NTZ"
    ),
}


def raw_ddl(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_TYPES[table].items())


def stage_ddl(table: str) -> str:
    spec = STAGES[table]
    types = {c: spec.widen.get(c, t) for c, t in RAW_TYPES[table].items()}
    return ", ".join([f"{spec.stage_sk} bigint"] + [f"{c} {types[c]}" for c in spec.columns])

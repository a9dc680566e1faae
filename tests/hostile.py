"""Generate small tables of adversarial but schema-valid test data. All values are synthetic.

Each column samples from a small pool, skewed toward its first value, to produce duplicate and hot keys.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql.types import ArrayType, DataType, StructType

from loadproof.land.layout import SCHEMAS
from loadproof.orders.jobs import ORDER_RULES_PATH
from loadproof.plans.rule_file import read_rule_file
from tests.support import write_tables

IDS = [7, -1, 0, -(2**40), 2**53 + 1, 2**53 + 2, *range(10, 40)]
ROW_COUNTS = {
    "tract_doi": 500,
    "acctg_feed": 1500,
    "setup_list": 400,
    "cross_reference": 300,
    "lineitem": 200,
}
PARENT_TABLES = {"agreement", "land_area", "customer"}
KEYLESS_TABLES = {"acctg_feed", "lineitem"}

VALUES_BY_COLUMN = {
    "list_name": "LANDGRID CODE_COMBINATION COMPANY TRACT_STATUS GEO_BASIN FORMATION HIERARCHY OTHER".split(),
    "feed_name": ["WELL", "OWNER", "OWNER", "OTHER"],
    "class_code": ["CON", "LSE"],
    "tract_status_category_code": ["PR", "ORRI", "NPRI", "MIN", "PARTMIN"],
    "interest_type_code": ["LESSOR", "ORRI", "NPRI", "MIN", "GWI", "COORRI"],
    "provision_type_code": ["BN", "MSPT", "PUGH"],
    "parent_type_code": ["AGR", "AST", "AST", "A:B"],
    "child_type_code": ["AST", "AGR", "AGR", ""],
    "parent_id": IDS[:12],
    "child_id": IDS[:12],
    "parent_tract_id": [0, 0, 0, *IDS[:8]],
    "child_tract_id": [0, 0, 0, *IDS[:8]],
    "company_int": [1, 0, -1],
    "active_flag": [0, 1, 2],
    "company_code": ["QVLO", "Zéro"],
    "owner_name": [
        "QVLO",
        "QVLA",
        "Zéro",
        "Zero",
        "ROYALTY RATE",
        "OVERRIDE BURDEN",
        "",
        'O"Neil, \nJr\\',
    ],
    "owner_number": ["OW1", "", *(f"OW{n}" for n in range(2, 600))],
    "well_number": ["W1", "", *(f"W{n}" for n in range(2, 60))],
    "asset_number": ["W1", "", *(f"W{n}" for n in range(40, 80))],
    "tract_number": ["0012", "12", "12A4", "", "００１２", "1.0", '1,"2"\r\n'],
    "api_number": ["01234567890123", "1234567890123", "012345678901234"],
    "l_linestatus": ["F", "O"],
    "o_orderstatus": ["F", "O", "P"],
    "l_returnflag": ["N", "R", "A"],
}
VALUES_BY_TYPE = {
    "bigint": IDS,
    "int": [0, 0, 0, 1],
    "string": ["A"] * 30 + ["", "NULL", "é"],
    "date": [date(2024, 2, 29), date(1900, 1, 1)],
    "timestamp_ntz": [
        datetime(2025, 3, 31, 23, 59, 59, 999999),
        datetime(2025, 4, 1),
        datetime(2025, 3, 9, 2, 30),
    ],
    "double": [0.05, 0.1, 0.075, -0.125, 1e17, float("nan"), float("inf")],
    "decimal(18,2)": [
        Decimal(text) for text in ("5", "10", "0", "-5", "0.01", "9999999999999999.99")
    ],
    "decimal(18,8)": [
        Decimal(text)
        for text in ["20"] * 12 + ["0", "20.00000001", "-1", "9999999999.99999999"]
    ],
}
STRING_MUTATIONS = [
    str.lower,
    "{}  ".format,
    "{} ".format,
    " {}".format,
    "{}\t".format,
    "{}\xa0".format,
    "{}\n".format,
]


def _generate_value(
    rng: random.Random, name: str, data_type: DataType, nullable: bool = True
) -> Any:
    if nullable and rng.random() < 0.07:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _generate_value(rng, field.name, field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        elements = [
            _generate_value(rng, name, data_type.elementType)
            for _ in range(rng.randrange(4))
        ]
        return elements + elements[: rng.randrange(2)]
    pool = VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[data_type.simpleString()]
    value = pool[0] if rng.random() < 1 / 3 else rng.choice(pool)
    mutation_rate = 0.2 if name in VALUES_BY_COLUMN else 0.03
    return (
        rng.choice(STRING_MUTATIONS)(value)
        if isinstance(value, str) and rng.random() < mutation_rate
        else value
    )


def _generate_rows(rng: random.Random, table: str, ddl: str) -> list[dict[str, Any]]:
    schema = StructType.fromDDL(ddl)
    row_count = ROW_COUNTS.get(table, 28 if table in PARENT_TABLES else 80)
    rows = [
        {
            f.name: _generate_value(
                rng, f.name, f.dataType, f.name not in ("list_name", "feed_name")
            )
            for f in schema
        }
        for _ in range(row_count)
    ]
    if table in KEYLESS_TABLES:
        return rows + rows[:20]
    # Skip the last few IDs so that some child rows have orphaned foreign keys.
    for row, unique_id in zip(rows, [*IDS[:-3], *range(100, 100 + row_count)]):
        row[schema.names[0]] = unique_id
    rng.shuffle(rows)
    return rows


def write_adversarial_tables(folder: Path, seed: int) -> str:
    """Generate and write adversarial data for the land and orders tables."""
    rng, (orders_layout, _) = random.Random(seed), read_rule_file(ORDER_RULES_PATH)
    schemas = SCHEMAS | {
        name: ddl
        for name, ddl in orders_layout.schemas.items()
        if name not in orders_layout.listed_rows
    }
    return write_tables(
        folder,
        schemas,
        {name: _generate_rows(rng, name, ddl) for name, ddl in schemas.items()},
    )

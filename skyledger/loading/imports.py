"""Validate the lines of the airport and client files and parse them into rows.

The files have no header, and fields are neither quoted nor trimmed: a line is split at every comma. Trailing empty
fields are dropped, and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import any_of, unique_value
from skyledger.model import AIRPORT, CLIENT, TEXT_WIDTHS, Entity
from skyledger.operators.frames import union_all
from skyledger.operators.ordered import build_segmented_window, total

AIRPORTS_FILE = "airports.csv"
CLIENTS_FILE = "clients.csv"
BRANDS_FILE = "aircraft_brands.txt"

# Field names of each CSV file, in order.
FIELDS = {
    AIRPORTS_FILE: ("name", "iata_code"),
    CLIENTS_FILE: ("firstname", "lastname", "email"),
}

LOADED = "loaded"


def split_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Split one file's lines into fields, keeping ``line_no``. All fields are null in lines flagged ``is_short``."""
    field_names = FIELDS[file_name]
    split_df = lines.where(F.col("file_name") == file_name).selectExpr(
        "file_name",
        "line_no",
        f"split(trim(TRAILING ',' FROM line_text), ',', {len(field_names) + 1}) AS fields",
    )
    is_short = f"size(fields) < {len(field_names)}"
    field_exprs = [
        f"if({is_short}, NULL, get(fields, {index})) AS {name}"
        for index, name in enumerate(field_names)
    ]
    return split_df.selectExpr(
        "file_name", "line_no", f"{is_short} AS is_short", *field_exprs
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every line of both files with its fields and its ``outcome``: short, too_long, duplicate or loaded.

    Client lines with enough fields get a sequential ``client_id`` in file order, even if they are later rejected.
    """
    airports = _with_outcome(
        split_lines(lines, AIRPORTS_FILE), AIRPORTS_FILE, identity=F.col("iata_code")
    )
    clients = _with_outcome(
        split_lines(lines, CLIENTS_FILE), CLIENTS_FILE, identity=unique_value("email")
    )
    numbered = (
        build_segmented_window(clients, [], ["line_no"])
        .add(client_id=total(F.expr("int(NOT is_short)")))
        .rows
    )
    validated = union_all(
        [
            airports,
            numbered.withColumn("client_id", F.expr("if(is_short, NULL, client_id)")),
        ]
    )
    return validated.select(
        "file_name", "line_no", "outcome", *AIRPORT.columns, "client_id", *CLIENT.values
    )


def build_loaded_tables(validated: DataFrame) -> dict[Entity, DataFrame]:
    """Build the airport and client tables from the lines that passed validation."""
    loaded = validated.where(F.col("outcome") == LOADED).withColumnRenamed(
        "client_id", "id"
    )
    files = {AIRPORT: AIRPORTS_FILE, CLIENT: CLIENTS_FILE}
    return {
        entity: loaded.where(F.col("file_name") == name).select(*entity.columns)
        for entity, name in files.items()
    }


def _with_outcome(parsed: DataFrame, file_name: str, identity: Column) -> DataFrame:
    is_too_long = any_of(
        F.length(name) > TEXT_WIDTHS[name] for name in FIELDS[file_name]
    )
    flagged = parsed.withColumn(
        "flaw", F.when(F.col("is_short"), "short").when(is_too_long, "too_long")
    )
    first_occurrences = (
        flagged.where("flaw IS NULL")
        .groupBy(identity)
        .agg(F.min("line_no").alias("line_no"))
    )
    joined = flagged.join(
        first_occurrences.selectExpr("line_no", f"'{LOADED}' AS verdict"),
        "line_no",
        "left",
    )
    return joined.withColumn(
        "outcome", F.coalesce("flaw", "verdict", F.lit("duplicate"))
    ).drop("flaw", "verdict")

"""Typed readers for the project tables.

Every table is read with an explicit schema (never inferred), so a file
whose column types drift fails loudly instead of silently changing
comparisons. Readers return lazy DataFrames: projections and filters that
callers add are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "activities": _schema(
        ("activity_id", L), ("molecule_id", S), ("canonical_smiles", S), ("standard_type", S),
        ("standard_relation", S), ("standard_value", S), ("standard_units", S), ("pchembl_value", D),
        ("assay_id", S), ("assay_type", S), ("assay_description", S), ("target_id", S),
        ("target_organism", S), ("source", S), ("measured_at", T), ("loaded_at", T),
    ),
    "molecules": _schema(("mol_key", L), ("smiles", S)),
    "mol_atoms": _schema(
        ("mol_key", L), ("atom_idx", I), ("element", S), ("aromatic", B), ("formal_charge", I), ("h_count", I),
    ),
    "mol_bonds": _schema(("mol_key", L), ("atom_a", I), ("atom_b", I), ("bond_order", D)),
    "external_activities": _schema(
        ("ext_id", L), ("canonical_smiles", S), ("standard_type", S), ("standard_relation", S),
        ("standard_value", D), ("standard_units", S), ("pchembl_value", D), ("assay_type", S),
        ("target_organism", S), ("assay_id", S),
    ),
    "library_lines": _schema(("line_id", L), ("file_name", S), ("line_no", I), ("line", S)),
    "model_scores": _schema(
        ("score_id", L), ("run_name", S), ("id", S), ("smiles", S), ("parsed_ok", B),
        ("prob_active", D), ("pred_class", S), ("pred_pic50", D), ("scored_at", T),
    ),
    "pose_lines": _schema(("line_id", L), ("path", S), ("line_no", I), ("text", S)),
    "structure_lines": _schema(("line_id", L), ("file_name", S), ("line_no", I), ("record", S)),
    "compound_files": _schema(("file_id", L), ("file_name", S), ("content", S)),
    "mol_records": _schema(("record_id", L), ("file_name", S), ("record_no", I), ("text", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "molecules")


def mol_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mol_atoms")


def mol_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mol_bonds")


def external_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "external_activities")


def library_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "library_lines")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def pose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pose_lines")


def structure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "structure_lines")


def compound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compound_files")


def mol_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mol_records")

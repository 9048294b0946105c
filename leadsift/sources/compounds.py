"""Compound files as users hand them in: CSV with a header, .smi files and plain lists of structures."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsift.functions.potency import strip_outer

#: Names of the structure and id columns; the first one that a file has counts.
SMILES_COLUMNS = ("smiles", "canonical_smiles", "SMILES")
ID_COLUMNS = ("id", "molecule_id")
LABEL_COLUMN = "class"
#: Compounds handed on at a time.
BATCH = 10_000


def csv_compounds(content: str) -> Iterator[tuple[int, str | None, str | None, str | None, bool]]:
    """Position, id, smiles, label and whether the file has labels, for each data row; nothing without a smiles column."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    rows = (row for row in csv.reader(io.StringIO(content, newline="")) if len(row) > 1 or "".join(row).strip())
    header = [name.strip("﻿") for name in next(rows, [])]
    smiles, name, label = (next((header.index(c) for c in names if c in header), None) for names in (SMILES_COLUMNS, ID_COLUMNS, (LABEL_COLUMN,)))
    if smiles is None:
        return
    for position, row in enumerate(rows):
        cells = dict(enumerate(cell or None for cell in row))
        yield position, str(position) if name is None else cells.get(name), cells.get(smiles), cells.get(label), label is not None


def _read_csv(files: DataFrame) -> DataFrame:
    names = ["position", "id", "smiles", "label", "labelled"]
    kinds = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content").to_pylist(), strict=True):
                rows = list(csv_compounds(content or ""))
                for at in range(0, len(rows), BATCH):
                    part = rows[at : at + BATCH]
                    columns = [pa.array(c, k) for c, k in zip(zip(*part, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array([file_id] * len(part), pa.int64()), *columns], names=["file_id", *names])

    return files.select("file_id", "content").mapInArrow(run, "file_id bigint, position int, id string, smiles string, label string, labelled boolean")


def _suffix() -> Column:
    return F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1))


def read_compounds(files: DataFrame) -> DataFrame:
    """Compounds of all files: file_id, position, id, smiles, label and labelled (the file has a label column).

    The suffix of file_name, in any case, tells the format. Positions count from 0: data rows of CSV
    files, lines of all others. Empty structures are null.
    """
    lines = files.filter(_suffix() != "csv").select("file_id", _suffix().alias("kind"), F.posexplode(F.split("content", "\r?\n")).alias("position", "line"))
    lines = lines.withColumn("line", strip_outer("line")).filter("line != '' and not (kind = 'smi' and startswith(line, '#'))")
    words = F.split("line", r"\s+")
    named = (F.col("kind") == "smi") & (F.size(words) > 1)
    listed = lines.select(
        "file_id",
        "position",
        F.when(named, F.get(words, F.lit(1))).otherwise(F.concat(F.lit("mol"), "position")).alias("id"),
        F.when(F.col("kind") == "smi", words[0]).otherwise(F.col("line")).alias("smiles"),
        F.lit(None).cast("string").alias("label"),
        F.lit(False).alias("labelled"),
    )
    return _read_csv(files.filter(_suffix() == "csv")).unionByName(listed).withColumn("smiles", F.nullif(strip_outer("smiles"), F.lit("")))


def without_structures(files: DataFrame) -> DataFrame:
    """file_id and file_name of CSV files without a structure column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = (next(csv.reader(io.StringIO((text or "").lstrip("﻿\r\n"), newline="")), []) for text in batch.column("content").to_pylist())
            yield batch.filter(pa.array([not set(header) & set(SMILES_COLUMNS) for header in headers], pa.bool_())).select(["file_id", "file_name"])

    return files.filter(_suffix() == "csv").select("file_id", "file_name", "content").mapInArrow(run, "file_id bigint, file_name string")

"""Line-oriented text formats held as (file, line number, text) rows.

Docking logs, pose files and receptor structure files arrive as one row per
physical line. Parsing is column arithmetic (``substring``, ``regexp_extract``,
``try_cast``) on those rows; "first line of a file with X" is a min-by
aggregate keyed by file, never an ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POSE_SUFFIX = "_out.pdbqt"
LOG_SUFFIX = ".log"
VINA_RESULT = "REMARK VINA RESULT:"


def fixed_number(text: str | Column, start: int, length: int) -> Column:
    """Number in 1-based character columns [start, start+length); NULL when not a number."""
    t = F.col(text) if isinstance(text, str) else text
    s = F.trim(F.substring(t, start, length))
    return F.when(s.rlike("^" + NUMBER + "$"), s.try_cast("double"))


def fixed_text(text: str | Column, start: int, length: int, trim: bool = True) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    s = F.substring(t, start, length)
    return F.trim(s) if trim else s


def atom_records(lines: DataFrame, text: str, elem_start: int = 77, elem_len: int = 2) -> DataFrame:
    """ATOM/HETATM records of fixed-width structure lines, bad coordinates dropped.

    Adds rec, name, resn, chain (as is), resi (text), elem (its columns, else
    the first character of name), x, y, z. Other input columns are kept.
    """
    rec = F.rtrim(F.substring(F.col(text), 1, 6))
    recs = lines.where(rec.isin("ATOM", "HETATM"))
    name = fixed_text(text, 13, 4)
    elem = fixed_text(text, elem_start, elem_len)
    parsed = recs.select(
        "*",
        rec.alias("rec"),
        name.alias("name"),
        fixed_text(text, 18, 3).alias("resn"),
        fixed_text(text, 22, 1, trim=False).alias("chain"),
        fixed_text(text, 23, 4).alias("resi"),
        F.when(elem != "", elem).otherwise(F.substring(name, 1, 1)).alias("elem"),
        fixed_number(text, 31, 8).alias("x"),
        fixed_number(text, 39, 8).alias("y"),
        fixed_number(text, 47, 8).alias("z"),
    )
    return parsed


def hetero_records(atoms: DataFrame, resn: str) -> DataFrame:
    """Fixed-width HETATM lines (target, value) of one hetero group per target, in order of atom name.

    The opposite of ``atom_records``: atoms have target, name, resi, elem, x, y and z.
    """
    serial = F.row_number().over(Window.partitionBy("target").orderBy("name", "resi"))
    name = F.when(F.length("elem") > 1, F.col("name")).otherwise(F.concat(F.lit(" "), "name"))
    line = F.format_string(f"HETATM%5d %-4s {resn:>3} A%4s    %8.3f%8.3f%8.3f  1.00  0.00          %2s", serial, name, "resi", "x", "y", "z", "elem")
    return atoms.select("target", line.alias("value"))


def pose_files(lines: DataFrame) -> DataFrame:
    """Lines of pose files with ligand = path without the pose suffix and name = its last path part."""
    p = lines.where(F.col("path").endswith(POSE_SUFFIX))
    ligand = F.expr(f"substring(path, 1, length(path) - {len(POSE_SUFFIX)})")
    return p.withColumn("ligand", ligand).withColumn("name", F.regexp_extract("ligand", r"([^/]*)$", 1))


def log_files(lines: DataFrame) -> DataFrame:
    p = lines.where(F.col("path").endswith(LOG_SUFFIX))
    return p.withColumn("ligand", F.expr(f"substring(path, 1, length(path) - {len(LOG_SUFFIX)})"))

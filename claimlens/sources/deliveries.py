"""Claim deliveries laid out by tenant, month and file family.

Extracts arrive as Parquet files whose names start with the delivery prefix
``<tenant>_<yyyy>_<mm>`` and name the *family* (source table) they hold, for
example ``<root>/<tenant>/medical/<tenant>_2025_03_medical_diagnosis.parquet``.
A Spark-written folder named that way counts as one delivery as well.

* :func:`delivery_files` lists every Parquet file under the root once and
  tags it with tenant, prefix and family, parsed from its path.
* :func:`scan_family` reads the files of one family for all tenants (or the
  chosen ones, pruned in the listing) in one drift-tolerant read (:mod:`claimlens.sources.ingest`) and attaches the
  tenant and prefix of each row's file, so families that carry no tenant
  column (diagnoses, procedures, providers) still know their tenant.
* :func:`scan_by_manifest` reads only the files whose prefix a manifest
  lists (the member job's work list, ``claim_manifest``): a semi join of the
  file list with the manifest's prefixes, on file metadata only.

All tenants are read by one scan; nothing loops over tenants or files on the
driver beyond the distinct footer schemas any Parquet read resolves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.schemas import TABLES
from claimlens.sources.ingest import ingest_files, list_files

# The claim file families, by the folder they are delivered in.
MEDICAL_FAMILIES = ("medical_cost", "medical_diagnosis", "medical_procedure", "medical_provider")
RX_FAMILIES = ("rx_drug_and_cost", "rx_diagnosis", "rx_provider")
FAMILIES = MEDICAL_FAMILIES + RX_FAMILIES

# A path component that starts with the delivery prefix and names a family:
# groups are tenant, year, month and family.
DELIVERY_NAME = (
    r"(?:^|/)([^/_]+)_([0-9]{4})_([0-9]{2})[^/]*?(" + "|".join(FAMILIES) + r")[^/]*\.parquet(?:/|$)"
)


def family_folder(family: str) -> str:
    """``medical`` or ``rx``: the per-tenant folder a family is delivered in."""
    if family not in FAMILIES:
        raise ValueError(f"unknown claim file family: {family}")
    return "medical" if family in MEDICAL_FAMILIES else "rx"


def delivery_name(tenant: str, year: int, month: int, family: str) -> str:
    """The relative path of one delivery: ``<tenant>/<folder>/<tenant>_<yyyy>_<mm>_<family>.parquet``."""
    return f"{tenant}/{family_folder(family)}/{tenant}_{year:04d}_{month:02d}_{family}.parquet"


def tag_deliveries(files: DataFrame, column: str = "path") -> DataFrame:
    """Add ``delivery_tenant``, ``delivery_prefix`` and ``family`` parsed from a path column.

    Paths that do not follow the delivery naming get NULLs.
    """
    path = F.col(column)

    def part(i: int):
        return F.regexp_extract(path, DELIVERY_NAME, i)

    matched = path.rlike(DELIVERY_NAME)
    tenant = F.when(matched, part(1))
    return files.withColumns(
        {
            "delivery_tenant": tenant,
            "delivery_prefix": F.when(matched, F.concat_ws("_", part(1), part(2), part(3))),
            "family": F.when(matched, part(4)),
        }
    )


def delivery_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, delivery_tenant, delivery_prefix, family) of every delivered claim file under ``root``."""
    return tag_deliveries(list_files(spark, root)).where(F.col("family").isNotNull())


def _read(spark: SparkSession, files: DataFrame, family: str) -> tuple[DataFrame, DataFrame]:
    rows, rejects = ingest_files(spark, None, TABLES[family], files=files.select("path"), keep_path=True)
    tagged = tag_deliveries(rows, "_file").drop("_file", "family")
    if "eg_nid" not in TABLES[family].fieldNames():
        tagged = tagged.withColumn("eg_nid", F.col("delivery_tenant"))
    return tagged, rejects


def scan_family(
    spark: SparkSession, root: str, family: str, tenants: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the delivered files of one family, for every tenant or only ``tenants``.

    Rows follow the family's declared schema plus ``eg_nid`` (from the path
    when the family has no tenant column), ``delivery_tenant`` and
    ``delivery_prefix``.  Choosing tenants prunes files from the listing, so
    other tenants' files are never opened.
    """
    family_folder(family)
    files = delivery_files(spark, root).where(F.col("family") == family)
    if tenants is not None:
        files = files.where(F.col("delivery_tenant").isin(*tenants))
    return _read(spark, files, family)


def manifest_prefixes(manifest: DataFrame) -> DataFrame:
    """One row per prefix of a manifest ``(emp_id, prefixes)``."""
    return manifest.select(F.explode("prefixes").alias("delivery_prefix")).distinct()


def scan_by_manifest(spark: SparkSession, root: str, family: str, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the family's files whose delivery prefix the manifest lists."""
    family_folder(family)
    files = (
        delivery_files(spark, root)
        .where(F.col("family") == family)
        .join(manifest_prefixes(manifest), "delivery_prefix", "left_semi")
    )
    return _read(spark, files, family)

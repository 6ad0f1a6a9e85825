"""Archive manifests: JSON documents whose 'files' member names the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def manifest_file_names(manifests: DataFrame, payload: str = "payload", id_col: str = "manifest_id") -> DataFrame:
    """One row per name under 'files': the keys when it is an object, the
    string elements when it is an array (others are not names). Empty listings
    give no rows."""
    listed = F.try_variant_get(F.try_parse_json(F.col(payload)), "$.files", "array<variant>")
    texts = F.filter(listed, lambda v: F.schema_of_variant(v) == "STRING")
    keys = F.json_object_keys(F.get_json_object(F.col(payload), "$.files"))
    names = F.coalesce(keys, F.transform(texts, lambda v: F.variant_get(v, "$", "string")))
    return manifests.select(F.col(id_col), F.explode(names).alias("file"))

"""Naming conventions for raw and landing files. Batch file expressions read the `kind` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faunaflow.kinds import LOADED_KINDS, is_kind


def base_name(path: Column | str) -> Column:
    """Return the last path segment, which is empty for a folder marker."""
    return F.substring_index(path, "/", -1)


def raw_file_name(name: Column) -> Column:
    """Build the file name for a raw record. A null name is rendered as "None"."""
    return F.concat(
        F.lit("unprocessed_"), F.coalesce(name, F.lit("None")), F.lit(".json")
    )


def batch_file_name(part_number: Column) -> Column:
    """Build the landing file name for the row's kind and `part_number`."""
    return F.concat(
        _batch_prefix(), F.lit("_part_"), part_number.cast("string"), F.lit(".json")
    )


def is_batch_file(path: Column | str) -> Column:
    """Check whether the path is a batch file that the warehouse load ingests."""
    file_name = base_name(path)
    return (
        is_kind(*LOADED_KINDS)
        & file_name.startswith(_batch_prefix())
        & file_name.endswith(".json")
    )


def extract_part_number(path: Column | str) -> Column:
    """Extract the part number from a name built by `batch_file_name`; null for any other name."""
    file_name = base_name(path)
    digits = F.regexp_extract(file_name, r"_part_([0-9]{1,18})\.json\z", 1)
    return F.when(file_name == batch_file_name(digits), digits.try_cast("bigint"))


def _batch_prefix() -> Column:
    return F.concat(F.lit("processed_"), "kind")

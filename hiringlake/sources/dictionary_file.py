"""Reader for the curated technology dictionary, stored as a single JSON array of entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, posexplode

from hiringlake import schemas
from hiringlake.functions.strict_json import parse_records
from hiringlake.session import materialize
from hiringlake.sources.folder import Folder


def read_dictionary_file(file: Folder) -> DataFrame:
    """Read the dictionary entries, with each entry's position in the file as ``entry_no``.

    Raises ValueError unless the path is a single file containing one complete array of objects.
    """
    raw_df = file.spark.read.text(file.pattern, wholetext=True)
    entries = parse_records(col("value"), schemas.DICTIONARY_ENTRY)
    parsed_df = materialize(raw_df.select(entries.alias("entries")))
    if tuple(parsed_df.agg(count("*"), count("entries")).first()) != (1, 1):
        raise ValueError(f"{file.path} is not one JSON array of dictionary entries.")
    indexed_df = parsed_df.select(posexplode("entries").alias("entry_no", "entry"))
    return indexed_df.select(col("entry_no").cast("bigint"), "entry.*")

"""Mark columns as secret and mask their values.

The flag is stored in column metadata, so it is preserved through selects, renames and joins.
Columns derived from a secret column do not inherit it.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from changewarden.functions.redaction import MASK

_SECRET_METADATA_KEY = "secret"


def mark_secret(schema: StructType, column_names: Collection[str]) -> StructType:
    """Return a copy of the schema with the given columns marked as secret."""
    return StructType(
        [
            (
                StructField(
                    field.name, field.dataType, metadata={_SECRET_METADATA_KEY: True}
                )
                if field.name in column_names
                else field
            )
            for field in schema
        ]
    )


def mask_secret_columns(df: DataFrame) -> DataFrame:
    """Replace every value in the secret columns, including nulls, with a constant mask."""
    masks = {
        field.name: F.lit(MASK)
        for field in df.schema
        if field.metadata.get(_SECRET_METADATA_KEY)
    }
    return df.withColumns(masks) if masks else df

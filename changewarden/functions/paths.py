"""Column expressions for slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName, concat_text


def has_extension(path: ColumnOrName, extension: str) -> Column:
    """Check whether a path has the given file extension, ignoring ASCII case."""
    return F.right(path, F.lit(len(extension) + 1)).rlike(rf"(?i)\A\.{extension}")


def file_name(path: ColumnOrName) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def path_sort_key(path: ColumnOrName) -> Column:
    """Return a sort key for directory traversal order: ``a/b.sql`` before ``a.sql``."""
    return F.split(path, "/")


def _resolve_component(resolved: Column, component: Column) -> Column:
    should_pop = (component == "..") & (F.try_element_at(resolved, F.lit(-1)) != "..")
    parent = F.slice(resolved, 1, F.array_size(resolved) - 1)
    return F.when(should_pop, parent).otherwise(F.array_append(resolved, component))


def normalize(path: Column) -> Column:
    """Drop empty and ``.`` components and resolve ``..``, preserving any ``..`` with no parent."""
    padded_path = concat_text("/", path, "/")
    is_normalized = ~padded_path.contains("//") & ~padded_path.contains("./")
    components = F.filter(
        F.split(path, "/"), lambda component: ~component.isin("", ".")
    )
    resolved = F.aggregate(
        components, F.array().cast("array<string>"), _resolve_component
    )
    return F.when(is_normalized, path).otherwise(F.array_join(resolved, "/"))


def escapes_root(normalized_path: Column) -> Column:
    """Check whether a normalized path points outside its root directory."""
    return (normalized_path == "..") | normalized_path.startswith("../")

"""Column expressions for the [name, type, label] entity entries in result rows.

Stored entries may be null or have fewer than three elements; missing elements are read as null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    col,
    get,
    struct,
    transform,
    when,
)

# The column name is cased differently in job output and in the archive.
RESULT_ENTRIES = "Predicted_Entity_and_Sentiment"
ARCHIVE_ENTRIES = "predicted_entity_and_sentiment"


def label_entities(
    entities_col: str = "entities", label_col: str = "sentiment"
) -> Column:
    """Build entries by appending the article's sentiment label to each [name, type] pair."""
    entries = transform(
        entities_col, lambda entity: array_append(entity, col(label_col))
    )
    return entries.alias(RESULT_ENTRIES)


def entry_name(entry: Column | str) -> Column:
    """Return the entity name as it appears in the headline."""
    return get(entry, 0)


def entry_type(entry: Column | str) -> Column:
    """Return the entity type, usually ORG, PER, LOC or MISC."""
    return get(entry, 1)


def entry_label(entry: Column | str) -> Column:
    """Return the sentiment label."""
    return get(entry, 2)


def article_label(entries_col: str = ARCHIVE_ENTRIES) -> Column:
    """Return a stored article's sentiment label, taken from its first entry."""
    return entry_label(get(entries_col, 0))


def mentioned_names(entries_col: str = ARCHIVE_ENTRIES) -> Column:
    """Return the non-null entity names of any type, one per mention."""
    return array_compact(transform(entries_col, lambda entry: entry_name(entry)))


def entity_names(entries_col: str = ARCHIVE_ENTRIES) -> Column:
    """Return the distinct non-null entity names of any type."""
    return array_distinct(mentioned_names(entries_col))


def brand_names(entries_col: str = ARCHIVE_ENTRIES) -> Column:
    """Return the distinct non-null names of ORG entities."""

    def get_brand_name(entry: Column) -> Column:
        return when(entry_type(entry) == "ORG", entry_name(entry))

    return array_distinct(array_compact(transform(entries_col, get_brand_name)))


def typed_names(entries_col: Column | str = ARCHIVE_ENTRIES) -> Column:
    """Return an (entity, entity_type) struct for each mention where both are non-null."""

    def to_mention_struct(entry: Column) -> Column:
        name = entry_name(entry)
        entity_type = entry_type(entry)
        mention = struct(name.alias("entity"), entity_type.alias("entity_type"))
        return when(name.isNotNull() & entity_type.isNotNull(), mention)

    return array_compact(transform(entries_col, to_mention_struct))

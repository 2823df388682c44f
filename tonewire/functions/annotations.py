"""Column expressions for parsing raw annotations from external models.

An annotation is a struct of ``result`` (string) and ``metadata`` (map of strings). NER models emit
one per entity mention in ``ner_chunk``; sentiment models emit one per sentence in ``class``. Null
or malformed values at any level produce null rather than an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    get,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from tonewire.functions.tone import CLASSES

# A plain cast would also accept Java literals such as "0.5f" and "0x1p-1".
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"


def _get_metadata(annotation: Column, key: str) -> Column:
    return try_element_at(annotation["metadata"], lit(key))


def chunk_type(chunk: Column) -> Column:
    """Return the entity type of a ``ner_chunk`` element."""
    return _get_metadata(chunk, "entity")


def chunk_entities(chunks: Column | str = "ner_chunk") -> Column:
    """Extract a [name, type] pair from each chunk, preserving order and nulls."""
    return transform(chunks, lambda chunk: array(chunk["result"], chunk_type(chunk)))


def first_class(class_annotations: Column | str = "class") -> Column:
    """Return the first sentence's annotation, which represents the headline, or null if absent."""
    return get(class_annotations, 0)


def first_label(class_col: str = "class") -> Column:
    """Return the first sentence's label. Label-only scans can prune the ``metadata`` field."""
    return get(col(class_col)["result"], 0)


def class_probability(annotation: Column, class_name: str) -> Column:
    """Return a class probability, or null if it is missing, unparseable or outside [0, 1]."""
    raw_value = _get_metadata(annotation, class_name)
    probability = raw_value.try_cast("double")
    return when(
        probability.between(0.0, 1.0) & raw_value.rlike(DECIMAL_PATTERN), probability
    )


def class_probabilities(annotation: Column) -> list[Column]:
    """Return the three probability columns, each aliased to its class name."""
    return [class_probability(annotation, name).alias(name) for name in CLASSES]


def _build_annotation(result: Column, **metadata: Column) -> Column:
    map_args = (
        arg
        for key, value in metadata.items()
        for arg in (lit(key), value.cast("string"))
    )
    return struct(result.alias("result"), create_map(*map_args).alias("metadata"))


def to_chunk_annotations(entities: Column | str) -> Column:
    """Convert [name, type] pairs to ``ner_chunk`` annotations, all with sentence index 0."""
    return transform(
        entities,
        lambda pair, index: _build_annotation(
            pair[0], entity=pair[1], sentence=lit(0), chunk=index
        ),
    )


def to_class_annotations() -> Column:
    """Convert a row's label and probabilities to a single-sentence ``class`` annotation array."""
    probabilities = {name: col(name) for name in CLASSES}
    return array(_build_annotation(col("sentiment"), sentence=lit(0), **probabilities))

"""Operators that turn a corpus of documents into training data for language models.

They read ``doc_id`` and ``text``, and follow these rules unless documented otherwise:

- Texts are never truncated. A null text is treated as empty.
- Every input row gets a result, and an empty table gives an empty result with the usual schema.
- Rows with the same id and text count as one document, and each gets that document's result.
- Where order matters, documents are sorted by id, nulls last. Different texts with the same id
  are separate documents, sorted by text hash.
- Other columns never affect a result. Where they are passed through, a result column overwrites
  an input column of the same name.
"""

"""Text preprocessing for language model training: filtering, deduplication, formatting, archiving and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as an empty string, and empty input produces an empty result.
- Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
- Documents are always read in full. Task memory scales with the longest document, not the corpus size.
- Other columns are never read, whatever their names. Operators that return documents pass them through unchanged.

Nothing outside this package imports it.
"""

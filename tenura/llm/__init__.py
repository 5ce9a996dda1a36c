"""Text preprocessing for language model training: extraction, filtering, deduplication, formatting and packing.

Nothing else in Tenura depends on this package. Its operators share these conventions:

- Documents have an integer `doc_id` and a `text`. Null text is treated as empty, and input text is never truncated.
- An empty input produces an empty result with the usual schema.
- Functions named `with_...` or `drop_...` preserve all input columns, overwriting any with the same name as an
  output column. Other functions read only the columns they reference.
"""

"""Text preprocessing for LLM training: filtering, deduplication, mixing, packing, search and formatting.

Each operator is a DataFrame transformation in its own module; ``jobs`` applies them to stored datasets. All operators
follow these conventions, in addition to those in their own docstrings:

* Null text is treated as an empty string, and input text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra input columns are allowed. An operator that adds columns overwrites existing ones with the same name.
"""

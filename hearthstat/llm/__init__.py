"""Corpus preparation for language model training: scanning, scoring, deduplication and mixing.

Every operator takes a DataFrame with `doc_id` and `text`. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null `doc_id`, `lang` or `source` is treated as a regular value and sorts last;
- each input row yields one output row, so duplicates get equal results and empty input stays empty;
- other columns are ignored, regardless of name. Operators that return documents pass them through.
"""

from hearthstat.runtime import register_module_by_value

register_module_by_value(__name__)

"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text`. Unless documented otherwise, null text
is treated as empty, null or duplicate `doc_id` values get no special handling, each input row
produces one output row, and other columns are ignored regardless of their names.

Nothing else in the library depends on this package.
"""

from namesake.plans.layout import register_module_by_value

register_module_by_value(__name__)

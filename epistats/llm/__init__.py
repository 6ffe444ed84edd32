"""Text preprocessing for LLM training: filtering, deduplication, formatting and packing.

Every operator is a function of DataFrames. Nothing else in the library depends on this package.
"""

from epistats.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization.

Every operator takes and returns DataFrames and reads only the columns listed in its docstring, so
extra columns are safe regardless of their names. Nothing else in the library imports this
package.
"""

from tillroll.llm.shipping import enable_pickle_by_value

enable_pickle_by_value()

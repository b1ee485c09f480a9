"""pairvote: reports and data jobs over logs of pairwise preference votes, on Spark.

Each vote names an item shown on the left (``lid``), one shown on the right (``rid``)
and the side that won (``voted``). Every operator here is a function from DataFrames
to a lazy DataFrame; nothing is collected unless a caller asks for it.
"""

from pairvote.session import work_dir

__all__ = ["work_dir"]

"""Writers for the text outputs: formatted lines in a folder of part files."""

from tally.sinks.text import (
    apriori_itemset_line,
    counted_index_line,
    fp_growth_itemset_line,
    inverted_index_line,
    read_back,
    son_itemset_line,
    stopword_csv_line,
    term_count_line,
    write_lines,
    write_single_line,
)

__all__ = [
    "apriori_itemset_line",
    "counted_index_line",
    "fp_growth_itemset_line",
    "inverted_index_line",
    "read_back",
    "son_itemset_line",
    "stopword_csv_line",
    "term_count_line",
    "write_lines",
    "write_single_line",
]

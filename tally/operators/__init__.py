"""DataFrame operators: text statistics, indexes, page-view reports, itemset mining."""

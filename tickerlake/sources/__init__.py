"""Sources and sinks: typed table reads, ticker text files and the price store."""

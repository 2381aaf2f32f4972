"""DataFrame-to-DataFrame building blocks.  None of them collects data to the
driver; all work is expressed as Spark plans."""

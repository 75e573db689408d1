"""DataFrame-to-DataFrame operators.  Each keeps ``crawl`` as a key column, so a plan over
many crawls groups, joins and ranks within each crawl without a per-crawl loop."""

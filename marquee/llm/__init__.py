"""Jobs that prepare text for training language models: near-duplicate and substring removal, quality
scores, benchmark and secret scans, URL rules, exact vector search, token encoding and token files.

Every operator takes DataFrames and returns one; `marquee.llm.queries` applies them to a folder of tables.
"""

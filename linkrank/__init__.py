"""linkrank: rank the pages of a wiki-style link corpus with Spark.

The package reads raw dump lines or saved graph states, extracts titles and
links, builds the directed link graph, passes damped rank along the links
for a fixed number of steps and writes the pages out in order of
importance.  Everything runs as Spark DataFrame jobs built from built-in
expressions.

Subpackages:

* ``functions``: column expressions for wiki markup and the text formats;
* ``sources``: table, text-file and saved-state readers and text sinks;
* ``operators``: extraction, graph, rank, ordering and statistics steps;
* ``plans``: whole jobs and the table-driven reports;
* ``streaming``: Structured Streaming ingestion of dump lines.
"""

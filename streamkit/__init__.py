"""streamkit: batch and streaming event-data operators as plain PySpark DataFrame functions.

Every operator takes DataFrames and returns DataFrames, so it composes with
``df.transform``.  Work is expressed with built-in column expressions wherever
they fit, so Catalyst can push filters down, prune columns and generate code;
Python runs only where a user function or custom streaming state is the point.

Sub-packages:

* ``sources``   - table loaders, text files, broker-topic records, change records,
  generated and custom (Python Data Source) inputs.
* ``functions`` - column expressions: tokenizers, typed JSON fields, masking,
  name normalisation.
* ``operators`` - row transforms, routing, running (rolling) aggregates, time and
  count windows, joins, de-duplication, patterns, placement, user functions.
* ``sinks``     - text, fan-out, custom, broker-topic encoding and JDBC writers.
* ``streaming`` - Structured Streaming forms: watermarked windows, keyed state,
  tables kept current by appended changes.
* ``plans``     - end-to-end jobs over the event tables, one function per query.
"""

__version__ = "0.1.0"

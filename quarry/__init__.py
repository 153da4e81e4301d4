"""quarry: data jobs over messy text and Hadoop-era formats, written as plain
functions over Spark DataFrames.

Subpackages: ``sources`` (readers), ``sinks`` and ``tables`` (writers and
layouts), ``operators`` (relational, ordering, routing, text, user code),
``functions`` (scalar expressions), ``plans`` (guarded saves and reuse of
saved stages), ``streaming`` (directory streams and sinks), the domain
packages ``weather``, ``listening``, ``cells`` and ``graph``, and ``jobs``,
which runs each job over a folder of tables.
"""

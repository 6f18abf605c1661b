"""Report pipelines: raw export tables in, typed tables loaded and returned.

Every ``*_load`` query reads its export tables from a folder, cleans them with
``rollcall`` operators, loads a fresh target table under the session's shared
folder with the dataset's load semantics, archives the cleaned rows, and
returns the target's content. The other queries are analyses over the same
exports. Each query takes ``(spark, tables_dir)`` plus keyword parameters.
"""

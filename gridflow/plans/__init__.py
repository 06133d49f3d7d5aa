"""The study's jobs and reports, organized by subject area.

Within each subpackage, most modules define DataFrame transformations. `jobs` handles path-based I/O, `queries` exposes
`(spark, folder)` entry points that run on a folder of tables, and `sql` contains the reference SQL used to test them.
"""

"""End-to-end jobs and the named queries built from them.

Every query function takes ``(spark, root)``, where ``root`` is the folder holding the input
tables, and returns a lazy DataFrame.
"""

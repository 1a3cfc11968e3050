"""Jobs that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the job that runs it over a
folder of tables. Nothing outside this subpackage imports it.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
tables. Texts may be null or empty, ids may repeat, and extra columns may carry
any name; every module says what it returns in those cases.
"""

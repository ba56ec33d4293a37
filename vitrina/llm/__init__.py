"""Jobs that turn a raw text corpus into language-model training data.

Each module holds one job: extraction from web pages, archive reading and
writing, duplicate removal, scoring, source mixing, tokenisation and chat
formatting. A job's ``run_*`` function takes a session and the folder of the
corpus tables; the functions behind it take DataFrames with any column names.
"""

"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; :mod:`.jobs`
applies them to the corpus tables (documents, pages, conversations,
embeddings). Nothing else in the library depends on this subpackage.
"""

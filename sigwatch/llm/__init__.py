"""Preparing text corpora for training: cleaning, near-duplicate removal, mixing and packing.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and, where
it says so, ``source`` or ``lang``) and uses only those columns, so extra
columns of any name do no harm.  ``jobs`` holds one function per operator
that applies it to the tables of a folder.

Intermediate tables go to the shared folder that the session names in
``spark.checkpoint.dir``; a lost executor costs only its own tasks.
"""

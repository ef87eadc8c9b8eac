"""Preparing text for language-model training: filtering, de-duplication, mixing and encoding.

Every operator takes DataFrames and returns DataFrames. ``quarry.llm.queries`` binds the operators
to the tables ``documents``, ``pages``, ``labels`` and ``embeddings``.
"""

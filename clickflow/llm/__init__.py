"""Preparing text for language-model training: filter, deduplicate, mix, pack, score.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a corpus folder.  Documents are rows of
``doc_id, text, lang, source, n_chars``; columns an operator doesn't name are
ignored or carried along unchanged.
"""

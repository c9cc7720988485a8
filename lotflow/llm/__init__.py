"""Preparing text corpora for language-model training: filter, de-duplicate, mix, score, encode.

Every module holds one operator (`DataFrame -> DataFrame`) and, at its end, the job that runs it
over a folder of tables. `corpus_pipeline.py` chains five of them.
"""

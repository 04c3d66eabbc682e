"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface, and a
``run_<job>(spark, root)`` entry that applies it to the tables of a folder:

* ``exact_copies``   - finds equal texts through a minimal perfect hash of the texts seen before;
* ``source_mix``     - repeats or thins documents so that sources reach target sizes;
* ``pseudonyms``     - replaces personal numbers and dates by others of the same format;
* ``chat``           - formats conversations from a template, with a loss mask;
* ``web_archives``   - writes and range-reads WARC records in ZIP packages;
* ``shingle_join``   - links documents whose word shingles overlap almost entirely;
* ``near_vectors``   - links embeddings of nearly the same direction;
* ``language_model`` - scores texts with a recurrent model;
* ``byte_pairs``     - encodes and decodes text with a byte-pair vocabulary;
* ``toxicity``       - a classifier that doesn't react to the mere mention of a group;
* ``repeated_lines`` - removes lines that many documents share;
* ``conversation_trie`` - a tree of the turns with which conversations begin;
* ``ranked_search``  - ranks documents by the terms of queries.

``words`` and ``tables`` hold what several of them share.
"""

"""Operators that prepare text for training language models.

* ``language``      -- language identification by naive Bayes over hashed character n-grams.
* ``html``          -- main text of web pages, template text found by repetition within a host.
* ``tokenfile``     -- token ids in compact binary blocks, read back by table lookup.
* ``licenses``      -- license notices found by votes of word k-grams on offset diagonals.
* ``quality``       -- text statistics and repeated substrings from a suffix array.
* ``chat``          -- one training example per assistant turn of a conversation.
* ``contamination`` -- passages of benchmark items inside documents.
* ``similar``       -- groups of near-duplicate documents by Jaccard similarity.
* ``scoring``       -- language-model score from word n-grams of the whole corpus.
* ``packing``       -- documents packed into sequences of a fixed token budget.
* ``whitening``     -- embeddings turned into uncorrelated components of variance one.
* ``repair``        -- conversations brought back to a sound order of roles by the cheapest edits.
* ``repeats``       -- passages cut that stand earlier in the corpus.

``queries`` holds one ``(spark, data_dir)`` entry point per operator.
"""

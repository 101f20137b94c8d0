"""revsense: review polarity classification on Spark.

Reads labelled review text, prepares it (tokens, stop words, Porter stems),
builds per-field TF-IDF features, trains and tunes naive Bayes, logistic
regression and one-vs-rest linear SVM classifiers, combines them by majority
vote, reports accuracy and weighted precision, recall and F1, and scores new
reviews in batch or as a stream with a saved bundle.
"""

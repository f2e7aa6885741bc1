"""tessera: batch and streaming analytics on Spark DataFrames.

Four families of jobs share one package:

* text classification of labelled mail lines (normalization, TF-IDF,
  logistic regression, linear SVM, hold-out metrics),
* k-means clustering of pixel vectors with standardization,
* film rating exploration, a bias baseline and ALS recommendations,
* point-in-polygon counting of geotagged posts per district.

``operators`` holds DataFrame -> DataFrame building blocks, ``functions``
the Column expressions they are made of, ``sources`` the readers and
writers, ``plans`` the runnable queries and end-to-end jobs, and
``streaming`` the Structured Streaming variants.
"""

__version__ = "0.1.0"

"""DataFrame operators, from corpus preparation to model comparison.

The operators share three schemas:

* A *corpus* has the columns defined by its ``LabelSpec``.
* *Examples* are corpus rows with standard columns: ``id``, ``comment_text`` and ``true_<label>``.
* *Scored* rows add ``model``, ``prob_<label>`` and, after thresholding, ``pred_<label>``.
"""

"""DataFrame transformations.

Parameter naming conventions:

* ``transactions``: raw input rows, with amounts and timestamps as strings;
* ``purchases``: transactions with a positive amount, from ``cleaning.clean_transactions``;
* ``cards``, ``holders`` and ``categories``: lookup tables prepared by ``cleaning``;
* ``card_days``: one row per card and calendar day, from ``indicators.card_days``.
"""

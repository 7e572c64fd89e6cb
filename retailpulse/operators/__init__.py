"""The dashboard's measures as DataFrame operators.

Modules group the operators by subject: :mod:`enrich` and :mod:`filters`
build the line-level views, :mod:`sales` aggregates sales lines,
:mod:`revenue`, :mod:`subscriptions`, :mod:`marketing` and :mod:`budget`
compute the reports, :mod:`quality` profiles the tables and :mod:`approx`
holds sketch-based estimates.
"""

"""Operators that prepare text corpora for training language models.

Input documents are a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators
treat null text as empty, and define a word as a run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Operators that pass their input through preserve its other
columns, overwriting any that share a name with an output column.
"""

from tallybox.session import pickle_module_by_value

pickle_module_by_value(__name__)

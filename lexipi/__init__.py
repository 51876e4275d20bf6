"""lexipi: word frequencies and deterministic point sampling as Spark DataFrame jobs.

The package has two families of work:

* text: tokenize lines, drop stop words, count and merge word frequencies,
  rank words and find the most frequent one;
* sampling: expand index ranges, place every index at its 2-D Halton point,
  tally points inside a circle and reduce tallies to ratio estimates
  (for the inscribed circle of the unit square this estimates pi).

Everything is expressed with the DataFrame API so Catalyst plans the work;
see ``lexipi.plans`` for ready-made jobs over stored tables and
``lexipi.streaming`` for their Structured Streaming forms.
"""

__version__ = "0.1.0"

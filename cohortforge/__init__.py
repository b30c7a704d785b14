"""cohortforge: clinical cohorts and point-in-time feature matrices on Spark.

The library turns health records into machine-learning inputs along two routes
that share one shape: code set -> index date -> label -> tall features ->
pivot -> profile.

* The coded-event route reads a concept vocabulary (``concept``,
  ``concept_ancestor``) and coded patient events (``person``,
  ``visit_occurrence``, ``condition_occurrence``, ``measurement``).
* The raw-extract route reads hospital extracts keyed by ICD codes and lab
  item ids (``patients``, ``admissions``, ``d_icd_diagnoses``,
  ``diagnoses_icd``, ``labevents``).

Every operator is a function from DataFrames to a DataFrame; the end-to-end
jobs in :mod:`cohortforge.plans` wire them together, stage intermediate
tables and return the result.
"""

__version__ = "0.1.0"

AFIB_ROOT = 4068155
"""Default phenotype root: the concept id of atrial fibrillation."""

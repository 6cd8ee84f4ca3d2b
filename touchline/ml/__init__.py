"""Win/draw/loss classifiers: feature assembly, a seeded split, scalers fitted
on training rows, models fitted in Spark tasks, and the model suite.

Everything is *grouped*: a `Group` column names the training set a row belongs
to ('All', or a league), and scalers, fits and scoring run for all groups in the
same Spark jobs.
"""

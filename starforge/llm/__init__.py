"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and, at its end, the job that
applies it to the corpus tables of a folder.  Nothing else in the library imports this
package.
"""

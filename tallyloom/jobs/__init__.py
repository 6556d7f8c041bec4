"""Runnable jobs that read inputs, apply a plan, write outputs and print reports.

Each job returns its result, read back from storage if it was written. Rerunning a job, including
after an interruption, overwrites its previous output.
"""

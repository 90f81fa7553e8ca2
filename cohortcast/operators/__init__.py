"""DataFrame -> DataFrame operators of the forecasting job.

Every operator is lazy: it adds to the logical plan and triggers no action.
"""

"""Models for segmentation, scoring, recommendation and forecasting.

The predefined ``*_query`` functions train on a folder of tables, save any fitted model to a scratch folder,
and return its predictions alongside the actual outcomes, where available.
"""

"""Gym competitions: repetition prediction and competitor segmentation."""

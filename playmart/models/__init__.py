"""Models trained on warehouse data for recommendation, prediction, segmentation and scoring."""

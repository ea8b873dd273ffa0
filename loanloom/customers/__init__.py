"""Customer analytics: latest profiles, attribute history, record linkage and segmentation."""

"""DataFrame-to-DataFrame operators: extraction, cleaning, features, reports and segmentation."""

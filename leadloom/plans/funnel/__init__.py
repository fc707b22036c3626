"""Sales funnel analysis based on deal stage history."""

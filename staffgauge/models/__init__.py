"""Regression model families for staffing norms, plus model persistence and scoring."""

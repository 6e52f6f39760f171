"""Campaign, budget and site traffic reports. Each report is a function that takes DataFrames and returns a DataFrame."""

"""Warehouse build orchestration: the layered build, its check suite, the gated build and the conformed build."""

"""Readers for catalog tables, directory trees and archives."""
